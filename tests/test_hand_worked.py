"""A small delivery worked by hand from the formulas, end to end through the library.

All rows below are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pinstrain.operators import feeds as feed_ops
from pinstrain.operators import reports, scoring
from pinstrain.operators.directory import build_geo_master
from pinstrain.sources.boundary import scan_boundary

ENROLMENT = """date,state,district,pincode,age_0_5,age_5_17,age_18_greater
01-12-2025, ORISSA ,khordha,751001,10,5,4
15-12-2025,Odisha,Khordha,751001.0,2,0,x
03-11-2025,tamil nadu,tuticorin,628 001,4,5,0
31-02-2025,Delhi,West,110059,9,9,9
05-12-2025,Select,Namakkal *,63700,1,1,1"""

BIOMETRIC = """date,state,district,pincode,bio_age_5_17,bio_age_17_
02-12-2025,Odisha,Khordha,751001,4,5
07-01-2026,Delhi,West,110059,100,50"""

DEMOGRAPHICS = """date,state,district,pincode,demo_age_5_17,demo_age_17_
09-11-2025,Tamil Nadu,Tuticorin,628001,2,10
10-12-2025,100000,100000,261201,0,5"""

DIRECTORY = """OfficeName,PinCode, District ,StateName,Latitude,Longitude
A,751001,KHORDHA,ODISHA,NA,85.8
B,751001,KHORDHA,ODISHA,20.25,85.75
C,751001,CUTTACK,ODISHA,20.5,85.9
D,628001,TUTICORIN,TAMIL NADU,0,78.1
E,110059,WEST,DELHI,28.5,77.0
F,261201,,,27.5,60.0"""

BOUNDARY = (
    '{"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {}, "geometry": {'
    '"type": "MultiPolygon", "coordinates": ['
    "[[[70,10],[92,10],[92,24],[84,24],[78,34],[70,24],[70,10]], [[76,14],[76,20],[82,20],[82,14],[76,14]]],"
    "[[[93,9],[95,9],[95,13],[93,13],[93,9]]]]}}]}"
)


def test_zscore_edge_cases(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "pincode string, EMA_i double")
    got = {r.pincode: r.z_score for r in scoring.zscore(df).collect()}
    assert got["a"] == pytest.approx(-1.224745, abs=1e-6) and got["b"] == pytest.approx(0.0) and got["c"] == pytest.approx(1.224745, abs=1e-6)
    same = spark.createDataFrame([("a", 5.0), ("b", 5.0)], "pincode string, EMA_i double")
    assert [r.z_score for r in scoring.zscore(same).collect()] == [0.0, 0.0]
    one = spark.createDataFrame([("a", 7.0)], "pincode string, EMA_i double")
    assert scoring.zscore(one).first().z_score == 0.0


def test_criticality_index_zero_max_is_null(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "pincode string, z_score double")
    assert [r.Criticality_Index for r in reports.criticality_index(df).collect()] == [None, None]


def test_month_weight_fallbacks(spark):
    df = spark.createDataFrame(
        [("p", "Dec", 2.0), ("p", "december", 2.0), ("p", "Q1", 2.0), ("p", "January", 2.0)],
        "pincode string, Month string, raw_load_t double",
    )
    got = [r.Wt for r in scoring.month_weight(df).collect()]
    assert got == [1.0, 1.0, 1.0, 0.04]
