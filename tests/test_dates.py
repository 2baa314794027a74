"""Date rules on worked vectors; NULL marks a date the site's rule cannot read."""

import datetime

import pytest
from pyspark.sql import functions as F

from newsforge.functions import dates as D
from tests.conftest import one


@pytest.mark.parametrize(
    "fn,value,expected",
    [
        (lambda c: D.date_day_first(c, strict=False), "05 OCT 2020", "05 October 2020"),
        (lambda c: D.date_day_first(c, strict=False), "5 Sept 2020", "5 Sept 2020"),
        (lambda c: D.date_day_first(c, strict=False), "Oct 2020", None),
        (lambda c: D.date_day_first(c, strict=False), None, None),
        (lambda c: D.date_day_first(c, strict=True), "5 Oct 20", "5 October 20"),
        (lambda c: D.date_day_first(c, strict=True), "5 October 2020", None),
        (lambda c: D.date_day_first(c, strict=True), "5 Oct 2020 ", None),
        (D.date_month_first_dateline, "Beijing, China, Oct. 05, 2020", "05 October 2020"),
        (D.date_month_first_dateline, "Sept. 9, 2019", "9 Sept 2019"),
        (D.date_month_first_dateline, "Oct.05, 2020", None),
        (D.date_month_first_dateline, "2020", None),
        (D.date_month_first, "Oct 14, 2020", "14 October 2020"),
        (D.date_month_first, "July 9, 2020", None),
        (D.date_numeric, " 05-10-2020\n", "5 October 2020"),
        (D.date_numeric, "31-02-2020", None),
        (D.date_numeric, "5-10", None),
        (D.date_embedded, '<span title="01/02/2019">\n10/09/2020</span>', "9 October 2020"),
        (D.date_embedded, "<span>soon</span>", None),
        (D.date_embedded, '<span title="01/02/2019">soon</span>', "2 January 2019"),
        (D.date_chinese, "03 十一月 2020", "03 November 2020"),
        (D.date_chinese, "03 11月 2020", None),
        (D.date_skip_prefix, " Monday 19 October, 2020 ", "19 October 2020"),
        (D.date_after_dateline, "Kuala Lumpur, Malaysia, 20 October 2020 ", "20 October 2020"),
        (D.date_after_dateline, "October 20, 2020", "2020"),
        (D.date_dehyphen, "28-October-2020", "28 October 2020"),
        (lambda c: D.date_from_body(c, "2020"), "VIENNA, 5 May 2019 - text \n", "5 May 2019"),
        (lambda c: D.date_from_body(c, "2020"), "Lead \n5 May 2019 \n", "5 May 2020"),
        (lambda c: D.date_from_body(c, "2020"), "Some 50 countries met \n", "50 countries 2020"),
        (lambda c: D.date_from_body(c, "2020"), "No digits \n", ""),
        (lambda c: D.date_from_body(c, "2020"), "Le 5 février 2019\n", "5 février 2019"),
    ],
)
def test_single_text_dates(spark, fn, value, expected):
    assert one(spark, fn, value) == expected


@pytest.mark.parametrize(
    "fn,value,expected",
    [
        (lambda c: D.date_from_nodes_day_month(c, "2020"), ["\n", "07", "\n", "OCT", "\n"], "07 October 2020"),
        (lambda c: D.date_from_nodes_day_month(c, "2020"), ["\n", "07"], None),
        (D.date_from_nodes_stripped, ["\n", " 07 ", "\n", "Oct", " 2019\n"], "07 October 2019"),
        (D.date_from_nodes_stripped, ["\n", " 07 ", "\n", "Octo", " 2019\n"], None),
    ],
)
def test_node_dates(spark, fn, value, expected):
    assert one(spark, fn, value, "array<string>") == expected


@pytest.mark.parametrize(
    "day,month_year,expected",
    [("\n\t12\t", "\n\tAug, 2020\t", "12 August 2020"), ("12", "08, 2020", None), ("12", "Aug 2020", None), (None, "Aug, 2020", None)],
)
def test_date_from_parts(spark, day, month_year, expected):
    df = spark.createDataFrame([(day, month_year)], "a string, b string")
    assert df.select(D.date_from_parts(F.col("a"), F.col("b"))).first()[0] == expected


def test_expand_month_is_case_sensitive(spark):
    df = spark.createDataFrame([("Oct",), ("OCT",), ("Sept",), ("Oct.",)], "t string")
    rows = df.select(D.expand_month(F.col("t"), True), D.expand_month(F.col("t"), False)).collect()
    assert [tuple(r) for r in rows] == [("October", "October"), (None, "OCT"), (None, "Sept"), (None, "Oct.")]


@pytest.mark.parametrize(
    "value,expected",
    [
        ("5 October 2020", datetime.date(2020, 10, 5)),
        ("05 Oct 2020", datetime.date(2020, 10, 5)),
        (" 9 May 2019 ", datetime.date(2019, 5, 9)),
        ("5 Sept 2020", None),
        ("Tue, 10/20/2020 - 12:00", None),
        ("50 countries 2020", None),
        ("5 October 20", None),
        ("31 February 2020", None),
        ("", None),
        (None, None),
    ],
)
def test_to_issue_date(spark, value, expected):
    assert one(spark, D.to_issue_date, value) == expected


def test_capitalize(spark):
    words = ["oct", "OCT", "o", "", "éTÉ", "mAï", "a-B"]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select(D.capitalize(F.col("w"))).collect()
    assert [r[0] for r in rows] == ["Oct", "Oct", "O", "", "Été", "Maï", "A-b"]
