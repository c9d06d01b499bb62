"""Rate limiting of gate notices: keep a notice only when it comes more than a gap after the last kept one.

Whether a notice is kept depends on the last kept notice of its key, a
chain that no window function expresses. The chain is cut into week-long
chunks processed in parallel. Within a chunk, the kept notices depend only
on the chunk's entry: the first notice more than ``gap`` after the last
notice kept before the chunk. That entry is either one of the notices in
the chunk's first ``gap`` or the first notice after it, so each chunk
reports, for each such candidate, the last notice the chain keeps in the
chunk. A pass over these small per-chunk summaries picks every chunk's
actual entry, and a last pass emits the kept notices. No task holds more
than one chunk of one key.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["tenant_id", "kind"]
DEFAULT_GAP = datetime.timedelta(hours=1)
CHUNK_SECONDS = 7 * 86400

_SUMMARY = T.StructType([
    T.StructField("tenant_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("chunk", T.LongType()), T.StructField("entry_t", T.LongType()),
    T.StructField("entry_id", T.LongType()), T.StructField("last_t", T.LongType()),
])
_ENTRY = T.StructType([
    T.StructField("tenant_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("chunk", T.LongType()), T.StructField("entry_id", T.LongType()),
])
KEPT = T.StructType([
    T.StructField("notice_id", T.LongType()), T.StructField("tenant_id", T.LongType()),
    T.StructField("kind", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
])


def _next_positions(t: np.ndarray, gap_us: int) -> np.ndarray:
    """For each position of sorted times ``t``, the first position more than ``gap`` later."""
    return np.searchsorted(t, t + gap_us, side="right")


def _chain(nxt: np.ndarray, start: int) -> list[int]:
    """Positions kept when the chain enters at ``start``."""
    kept, i = [], start
    while i < len(nxt):
        kept.append(i)
        i = int(nxt[i])
    return kept


def throttle(notices: DataFrame, gap: datetime.timedelta = DEFAULT_GAP,
             chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Kept notices: per (tenant, kind) in ts order (ties by id), the first, then each one
    more than ``gap`` after the last kept one. Exact repeats count once."""
    gap_us = int(gap.total_seconds() * 1_000_000)
    chunk_us = max(int(chunk_seconds * 1_000_000), gap_us)
    rows = notices.select("tenant_id", "notice_id", "kind", "ts").distinct().withColumn(
        "_t", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts)"))
    rows = rows.withColumn("chunk", F.floor(F.col("_t") / chunk_us).cast("long"))

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_t", "notice_id"]).reset_index(drop=True)
        t = pdf["_t"].to_numpy(dtype="int64")
        chunk = int(pdf["chunk"].iloc[0])
        head_end = chunk * chunk_us + gap_us
        n_head = int(np.searchsorted(t, head_end, side="right"))
        nxt = _next_positions(t, gap_us)
        ids = pdf["notice_id"].to_numpy()
        out = []
        last_of: dict[int, int] = {}
        for e in range(min(n_head + 1, len(t)) - 1, -1, -1):
            # Chains of later candidates are already known; reuse them once they meet.
            i = e
            while int(nxt[i]) < len(t) and int(nxt[i]) not in last_of:
                i = int(nxt[i])
            last = last_of[int(nxt[i])] if int(nxt[i]) < len(t) else i
            last_of[e] = last
            out.append((int(t[e]), int(ids[e]), int(t[last])))
        res = pd.DataFrame(out, columns=["entry_t", "entry_id", "last_t"])
        res.insert(0, "chunk", chunk)
        res.insert(0, "kind", pdf["kind"].iloc[0])
        res.insert(0, "tenant_id", pdf["tenant_id"].iloc[0])
        return res

    summaries = rows.groupBy(*KEY, "chunk").applyInPandas(summarize, _SUMMARY)

    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        # Per key: a handful of summary rows per day of notices, walked in time order.
        pdf = pdf.sort_values(["chunk", "entry_t", "entry_id"])
        last = None
        picked = []
        for c, g in pdf.groupby("chunk", sort=True):
            ok = g if last is None else g[g["entry_t"] > last + gap_us]
            if ok.empty:
                continue
            row = ok.iloc[0]
            picked.append((c, int(row["entry_id"])))
            last = int(row["last_t"])
        return pd.DataFrame({"tenant_id": pdf["tenant_id"].iloc[0], "kind": pdf["kind"].iloc[0],
                             "chunk": [p[0] for p in picked], "entry_id": [p[1] for p in picked]},
                            columns=["tenant_id", "kind", "chunk", "entry_id"])

    entries = summaries.groupBy(*KEY).applyInPandas(stitch, _ENTRY)

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_t", "notice_id"]).reset_index(drop=True)
        t = pdf["_t"].to_numpy(dtype="int64")
        starts = pdf.index[pdf["_entry"].notna()].tolist()
        kept = _chain(_next_positions(t, gap_us), starts[0]) if starts else []
        k = pdf.iloc[kept]
        return pd.DataFrame({"notice_id": k["notice_id"], "tenant_id": k["tenant_id"],
                             "kind": k["kind"], "ts": k["ts"]})

    # Notices without a tenant or a kind are a key of their own, so nulls must meet.
    marks = entries.select(*[F.col(c).alias(f"_{c}") for c in (*KEY, "chunk", "entry_id")], F.lit(True).alias("_entry"))
    same = F.col("_entry_id") == F.col("notice_id")
    for c in (*KEY, "chunk"):
        same &= F.col(f"_{c}").eqNullSafe(F.col(c))
    marked = rows.join(marks, same, "left").select(*rows.columns, "_entry")
    return marked.groupBy(*KEY, "chunk").applyInPandas(emit, KEPT)


def notice_volume(notices: DataFrame, kept: DataFrame) -> DataFrame:
    """Raised and kept notices per tenant, kind and hour."""
    hour = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")
    raised = notices.distinct().groupBy("tenant_id", "kind", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("raised"))
    emitted = kept.groupBy("tenant_id", "kind", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("emitted"))
    return raised.join(emitted, ["tenant_id", "kind", "hour"], "left").select(
        "tenant_id", "kind", "hour", "raised", F.coalesce(F.col("emitted"), F.lit(0)).alias(
            "emitted"))
