"""Helpers shared by the tests: small tables, feed segments, frame comparison."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def zone_lines(spark, lines: list[str]):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no int, line string")


def feed_lines(spark, lines: list[str | None], start=dt.datetime(2018, 11, 1)):
    rows = [(i, start + dt.timedelta(seconds=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "record_offset bigint, published_at timestamp, line string")


def write_segments(folder: str, segments: list[list[str]], first_offset: int = 0, end_of_feed: bool = True) -> None:
    """Write feed segments as Parquet files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    existing = len([f for f in os.listdir(folder) if f.endswith(".parquet")])
    offset = first_offset
    base = time.time() - 1000
    batches = [[(line, False) for line in seg] for seg in segments]
    if end_of_feed:
        batches.append([(None, True)])
    for i, batch in enumerate(batches):
        n = existing + i
        table = pa.table(
            {
                "record_offset": pa.array(range(offset, offset + len(batch)), pa.int64()),
                "published_at": pa.array(
                    [dt.datetime(2018, 11, 1) + dt.timedelta(seconds=offset + k) for k in range(len(batch))],
                    pa.timestamp("us", tz="UTC"),
                ),
                "line": pa.array([line for line, _ in batch], pa.string()),
                "end_of_feed": pa.array([flag for _, flag in batch], pa.bool_()),
            }
        )
        offset += len(batch)
        path = f"{folder}/seg-{n:05d}.parquet"
        pq.write_table(table, path)
        os.utime(path, (base + 10 * n, base + 10 * n))


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif str(s.dtype).startswith("datetime64"):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            first = s.dropna().iloc[0] if s.notna().any() else None
            if isinstance(first, dt.date) and not isinstance(first, dt.datetime):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
            elif first is not None and not isinstance(first, (str, bytes)) and hasattr(first, "__len__"):
                out[c] = s.map(lambda v: None if v is None else tuple(v))
    return out.sort_values(list(out.columns), key=_as_text).reset_index(drop=True)


def _as_text(col: pd.Series) -> pd.Series:
    return col.astype(str)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    a, b = normalise(got), normalise(want)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            close = (x.astype(float) - y.astype(float)).abs() <= 1e-6 * (1 + y.astype(float).abs())
            ok = close | (x.isna() & y.isna())
        else:
            ok = (x.astype(object) == y.astype(object)) | (x.isna() & y.isna())
        assert ok.all(), f"column {c}: {x[~ok].head(3).tolist()} vs {y[~ok].head(3).tolist()}"
