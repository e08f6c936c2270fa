"""Reads test tables without Spark."""

import pandas as pd


def read_pandas(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")
