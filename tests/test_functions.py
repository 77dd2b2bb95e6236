import hashlib
from vesta.functions.money import money_avg, money_sum
from vesta.functions.numbers import iso_date, lenient_double, lenient_integer
from vesta.functions.text import one_line, title_case, trim_spaces, word_count


def test_title_case_keeps_apostrophe_and_accents(spark):
    df = spark.createDataFrame([("  joelma o'neiro ",), ("ÉRICA da silva",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case(trim_spaces("s"))).collect()]
    assert got == ["Joelma O'neiro", "Érica Da Silva", None]


def test_lenient_numbers_reject_words_commas_and_exponents(spark):
    rows = [(" 12 ", "1.50"), ("dois", "38,95"), ("", "1e3"), ("-7", "-2.5"), ("1.5", "NaN")]
    df = spark.createDataFrame(rows, "i string, d string")
    got = df.select(lenient_integer("i").alias("i"), lenient_double("d").alias("d")).collect()
    assert [r.i for r in got] == [12, None, None, -7, None]
    assert [r.d for r in got] == [1.5, None, None, -2.5, None]


def test_iso_date_only_accepts_exact_shape(spark):
    df = spark.createDataFrame([("2025-03-01",), ("01/03/2025",), ("2025-02-30",), ("",)], "s string")
    got = [r[0] for r in df.select(iso_date("s")).collect()]
    assert str(got[0]) == "2025-03-01" and got[1:] == [None, None, None]


def test_word_count_and_one_line(spark):
    df = spark.createDataFrame([("a  b\nc ",), ("",), ("   ",), (None,)], "s string")
    got = df.select(word_count(one_line("s")).alias("w"), one_line("s").alias("t")).collect()
    assert [r.w for r in got] == [3, 0, 0, 0]
    assert got[0].t == "a  b c"


def test_money_is_exact_and_half_up(spark):
    df = spark.createDataFrame([(1.005,), (0.1,), (0.2,)], "v double")
    row = df.agg(money_sum("v").alias("s"), money_avg("v", 3).alias("m")).head()
    assert row.s == 1.31
    assert row.m == 0.435
    one = spark.createDataFrame([(0.125,)], "v double").agg(money_sum("v")).head()[0]
    assert one == 0.13
