import datetime as dt
import json

import pytest
from tickvault.plans import markets, streams

OBS = ("arrival long, position int, source string, kind string, market string, "
       "assets_ids array<string>, outcomes array<string>")


def obs(spark, rows):
    return spark.createDataFrame(rows, OBS)


YN = ["Yes", "No"]


def test_batch_and_stream_admission_agree(spark, sf01):
    batch = {tuple(r) for r in markets.admit_lifecycle(spark, sf01).collect()}
    stream = {tuple(r) for r in streams.stream_admit_lifecycle(spark, sf01).collect()}
    assert batch == stream and batch


PAGE = "arrival long, timestamp_received long, body string"
