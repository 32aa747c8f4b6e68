"""Snapshots are complete only as marked."""

import os

import pytest
from pyspark.sql import functions as F
from gatehouse.sources import requests as R


def test_a_body_that_repeats_a_key_is_an_object(spark):
    # A made-up body; the last value counts.
    body = '{"email":"a@x.example","email":"b@x.example","password":"p"}'
    row = R.with_body(spark.createDataFrame([(body,)], "body string")).select("malformed", "email", F.col("password")).first()
    assert tuple(row) == (False, "b@x.example", "p")
