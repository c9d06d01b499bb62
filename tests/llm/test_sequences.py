"""Packing, token counts, pseudonyms and neighbours, on rows made up for the tests."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from agendaflow.llm import neighbours, packing, pseudonyms, token_counts


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_pieces_hold_the_tokenizers_ids_without_gaps(odd_docs, no_docs, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for r in odd_docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), 64):
            expected[r.doc_id, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())] += 1
    packed = packing.pack_documents(odd_docs, tokenizer_path, capacity=64).collect()
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32) for r in packed) == expected
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 64 + 1
    assert packing.pack_documents(no_docs, tokenizer_path).count() == 0


@pytest.mark.parametrize("text", [
    "Don't stop... it's 5's <|endoftext|>", "á H̱ b", "\x1c x\xa0y 　 Ünï", "x\x01y \x01", "A.b,,c!! d&&& É.", " ",
    "End<|endoftext|>Next <|ENDOFTEXT|> <|startoftext|>A"])
def test_ids_equal_the_tokenizers_own(text, tokenizer_path):
    tokens = packing.TokenBytes(tokenizer_path)
    expected = np.array(tokens.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert list(tokens.encode([text, text])) == [expected, expected]


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    for _ in range(30):
        counts = {int(n): int(rng.integers(1, 50)) for n in rng.choice(np.arange(1, 101), rng.integers(1, 60), False)}
        used, sequences = Counter(), 0
        for lengths, times in packing.plan_sequences(counts, 100):
            assert sum(lengths) <= 100 and times > 0
            sequences += times
            for n in lengths:
                used[n] += times
        assert used == Counter(counts)
    assert packing.plan_sequences({50: 4, 30: 2, 20: 2}, 100) == [((50, 50), 2), ((30, 30, 20, 20), 1)]


def test_token_counts_do_not_depend_on_blocks(spark, tmp_path):
    rng = np.random.default_rng(2)
    files = {"a": rng.integers(0, 9, 5000), "b": np.array([7, 7]), "c": np.array([3, 3, 3]), "d": np.array([], int)}
    expected = []
    for name, ids in files.items():
        ids.astype("<u2").tofile(tmp_path / name)
        documents = "".join(map(str, ids)).split("7")
        for i, document in enumerate(documents):
            if i < len(documents) - 1 or document:
                expected.append((name, i, len(document), i < len(documents) - 1))
    for block in (8, 1000, 1 << 20):
        found = token_counts.document_lengths(token_counts.token_files(spark, str(tmp_path)), 7, 2, block).collect()
        assert sorted((r.path[-1], r.number, r.n_tokens, r.ended) for r in found) == sorted(expected)


def test_pseudonyms_keep_formats_and_links(spark, odd_docs):
    # Made-up personal data.
    kept = "order 4644348398010898, 999.1.1.1, 2023-02-30, 1234567, v1.2.3.4.5"
    texts = ["card 4644348398010899 or 4644-3483-9801-0899, born 2024-02-29.", "+1 (652) 555-4544, 4644348398010899",
             "22.102.42.45 a.b@mail.example.com 29/02/2024", kept, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pseudonyms.pseudonymized(docs, "k").orderBy("doc_id").collect()]
    card = re.search(r"card (\d{16}) or ([\d-]{19}), born \d{4}-\d\d-\d\d\.$", new[0])
    assert card[1] == card[2].replace("-", "") != "4644348398010899"
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}, " + card[1], new[1]) and "555-4544" not in new[1]
    assert re.fullmatch(r"[\d.]+ user\d+@mail\.example\.com \d\d/\d\d/\d{4}", new[2]) and "22.102" not in new[2]
    assert new[3:] == [kept, None, ""]
    assert pseudonyms.pseudonymized(odd_docs, "k").exceptAll(odd_docs).count() == 0


def test_numbers_beside_each_other_get_their_own_pseudonyms(spark):
    # Made-up personal data.
    card, amex, phone = "4111 1111 1111 1111", "3782 822463 10005", "652-555-4544"
    texts = [card, amex, phone, f"{card} 12/26", f"{card} 123", f"{card} 1234 5", f"12 {card}", f"2019 {card} 2020",
             f"12345 {card}", f"{amex} 1234", f"{phone} 123", f"123 {phone} 4567", f"{card} {phone}", f"{phone} {card}",
             f"{card} {card} 12\n{card} 652.555.4544", "4111 1111 1111 1112 3", "2015 2016 2017 2018 2019 2020 2021"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = [r.text for r in pseudonyms.pseudonymized(docs, "k").orderBy("doc_id").collect()]
    assert not set(new[:3]) & set(texts)
    for old, found in zip(texts[:-2], new):
        for value, other in zip((card, amex, phone, "652.555.4544"), (*new[:3], new[2].replace("-", "."))):
            old = old.replace(value, other)
        assert found == old
    assert new[-2:] == texts[-2:]


def test_different_dates_get_different_pseudonyms(spark):
    days = spark.sql("SELECT explode(sequence(date'2020-01-01', date'2027-12-31')) AS day")
    dates = days.select(F.explode(F.array(*[F.date_format("day", form) for form in (
        "yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")])).alias("text")).distinct()
    new = pseudonyms.pseudonymized(dates, "k").cache()
    assert new.distinct().count() == dates.count() > 6000
    assert new.filter("NOT text RLIKE '^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})$'").count() == 0
    assert new.join(dates, "text").count() < 0.05 * dates.count()


def test_phone_numbers_in_groups_of_two_digits_get_pseudonyms(spark):
    # Made-up phone numbers.
    texts = ["+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "+32 470 12 34 56"]
    docs = spark.createDataFrame([(i, f"Tel. {text}, 12 rue") for i, text in enumerate(texts)], "doc_id long, text string")
    new = [r.text for r in pseudonyms.pseudonymized(docs, "k").orderBy("doc_id").collect()]
    for old, found in zip(texts, new):
        assert old not in found and found.startswith(f"Tel. {old[:3] if old[0] == '+' else ''}")
        assert re.sub(r"\d", "0", found) == re.sub(r"\d", "0", f"Tel. {old}, 12 rue") and found.endswith(", 12 rue")
    assert new[2].replace(" ", "") == new[3].replace(" ", "").replace(".", "").replace("Tel", "Tel.")


def test_digits_are_permuted_without_collisions(spark):
    codes = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, F.lit("0")).alias("code"))
    new = codes.select(pseudonyms.permuted_digits(F.col("code"), "k").alias("new"), "code")
    assert new.select("new").distinct().count() == 1000 and new.filter("length(new) <> 3").count() == 0
    assert new.filter("new = code").count() < 20


def test_neighbours_equal_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:400] = vectors[100]  # half of all rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [1.0, None] * 4), (903, [float("nan")] * 8), (904, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, vector array<float>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float)
    hits = 0
    for query in range(0, 600, 20):
        scores = (exact * exact[query]).sum(1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:5].tolist()
        assert len(found[query]) == 5
        hits += len(set(best) & set(found[query]))
    assert len(found) == 30 and hits >= 0.9 * 150
    assert found[100] == [101, 102, 103, 104, 105] or exact[100] @ exact[100] < max(exact @ exact[100])
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
