"""Tests for running corpus jobs from the command line."""

import runpy
import sys

import numpy as np
import pandas as pd

from tillsight import cli


def test_cli_runs_token_file_counts(spark, tmp_path, monkeypatch):
    np.array([7, 7, 1, 7], "<u2").tofile(tmp_path / "tokens.bin")
    arguments = f"run token_file_counts --data {tmp_path} --out {tmp_path}/out --set separator=1"
    monkeypatch.setattr(sys, "argv", ["tillsight.llm", *arguments.split()])
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    runpy.run_module("tillsight.llm", run_name="__main__")
    assert pd.read_parquet(tmp_path / "out/result").sort_values(
        "ordinal"
    ).n_tokens.tolist() == [2, 1]
