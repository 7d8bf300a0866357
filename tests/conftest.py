import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from eventide.session import build_session

TABLES = ["taxi_rides", "taxi_fares", "card_transactions", "transaction_feed", "spend_report",
          "click_feed", "payment_feed", "text_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "eventide-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-tests-"))
        session.conf.set("spark.checkpoint.dir", session.sparkContext.getCheckpointDir())
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat") \
                and not isinstance(s.dropna().iloc[0], str):
            df[c] = pd.to_datetime(s).astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Equal as multisets of rows; floats compared with a relative tolerance."""
    got, want = _normal(got), _normal(want)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g = got.sort_values(cols, na_position="first").reset_index(drop=True)
    w = want.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = ((a.astype(object) == b.astype(object)) | (a.isna() & b.isna())).to_numpy()
        bad = np.where(~ok)[0]
        assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, e.g. {g.iloc[bad[:2]].to_dict('records')} vs {w.iloc[bad[:2]].to_dict('records')}"
