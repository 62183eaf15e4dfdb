import datetime
import math

import pandas as pd


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return float(f"{v:.9g}")
    return v


def rows(pdf: pd.DataFrame, ordered: bool = False):
    out = [tuple(norm(v) for v in r) for r in pdf.itertuples(index=False)]
    return out if ordered else sorted(out, key=repr)


def assert_same(spark_df, duck_df, ordered: bool = False):
    a = spark_df.toPandas()
    assert list(a.columns) == list(duck_df.columns)
    assert len(a) == len(duck_df)
    assert rows(a, ordered) == rows(duck_df, ordered)
