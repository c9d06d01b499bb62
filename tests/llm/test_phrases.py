import re
from collections import Counter, defaultdict

from agendaflow.llm.phrases import collocations


def counted_one_by_one(rows, min_count, reported):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, seen in counts.items():
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * phrases[p[i:i + k]]}
        ranked = []
        for p, a in phrases.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                  for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:reported], 1)]
    return sorted(found)


def with_languages(docs):
    return docs.selectExpr("text", "CASE WHEN doc_id % 7 = 0 THEN NULL WHEN doc_id % 2 = 0 THEN 'en' ELSE 'fr' END AS lang",
                           "size AS n", "source AS phrase")


def test_phrases_equal_counting_one_by_one(odd_docs):
    docs = with_languages(odd_docs)
    rows = [(row.lang, row.text) for row in docs.collect()]
    got = sorted(tuple(row)[:8] for row in collocations(docs, 5, 300).collect())
    assert got == counted_one_by_one(rows, 5, 300) and len(got) > 300


def test_repeated_words_and_punctuation(spark):
    rows = [("en", "Go go GO go go. go\tgo, stop!x y z"), ("en", "x  y z;x y z x\ny z")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(row)[:8] for row in collocations(docs, 3, 50).collect())
    assert got == counted_one_by_one(rows, 3, 50)


def test_a_phrase_names_the_expression_around_it(spark):
    notice = "this text may be copied by anyone at any time"
    rows = [("en", f"{word} {notice} {word}") for word in ("a", "b", "c", "d", "e", "f")]
    found = {row.phrase: row.expression for row in collocations(
        spark.createDataFrame(rows, "lang string, text string"), 6).collect()}
    assert found["may be copied by"] == notice


def test_empty_table_gives_no_phrases(no_docs):
    assert collocations(with_languages(no_docs)).count() == 0
