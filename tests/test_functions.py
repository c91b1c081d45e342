from pyspark.sql import functions as F

from clickweave.functions import event_text, millis_text, parse_click_line, split_words


def test_split_words_like_java_split(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("x\ty z\r",), ("tail \r",)], "v string")
    got = [r[0] for r in df.select(split_words("v")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty", "z\r"], ["tail", "\r"]]


def test_millis_text_trims_trailing_zeros(spark):
    df = spark.createDataFrame([(1000,), (1500,), (1120,), (1010,), (1123,), (None,), (-1,)], "ms bigint")
    got = [r[0] for r in df.select(millis_text("ms")).collect()]
    assert got == [
        "1970-01-01 00:00:01.0",
        "1970-01-01 00:00:01.5",
        "1970-01-01 00:00:01.12",
        "1970-01-01 00:00:01.01",
        "1970-01-01 00:00:01.123",
        None,
        "1969-12-31 23:59:59.999",
    ]


def test_millis_text_ignores_session_zone(spark):
    df = spark.createDataFrame([(1000,)], "ms bigint")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert df.select(millis_text("ms")).first()[0] == "1970-01-01 00:00:01.0"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_event_text_renders_nulls(spark):
    df = spark.createDataFrame([("Vera", "./shop", 1000), (None, None, None)], "user_name string, url string, ts_ms bigint")
    got = [r[0] for r in df.select(event_text()).collect()]
    assert got == [
        "Event{user='Vera', url='./shop', timestamp=1970-01-01 00:00:01.0}",
        "Event{user='null', url='null', timestamp=null}",
    ]


def test_parse_click_line_rules(spark):
    lines = [
        ("Vera, ./shop, 1000", ("Vera", "./shop", 1000)),
        ("a, b, +5, extra", ("a", "b", 5)),
        ("a,b,-7", ("a", "b", -7)),
        ("\ta , b\r, 12\r", ("a", "b", 12)),
        ("a, b, 5, ", ("a", "b", 5)),
        ("a, b, 5,,,", ("a", "b", 5)),
        (", , 3", ("", "", 3)),
        ("a,b", None),
        ("a,b,1.5", None),
        ("a,b,", None),
        ("a, b, ", None),
        ("", None),
        ("   ", None),
        ("a,b,9223372036854775808", None),
        ("a,b,9223372036854775807", ("a", "b", 9223372036854775807)),
        ('{"user": "a", "url": "b", "ts": 1}', None),
        ("a,b,1e3", None),
        ("user, url, timestamp", None),
    ]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(lines)], "i int, v string")
    got = {r["i"]: r["c"] for r in df.select("i", parse_click_line("v").alias("c")).collect()}
    for i, (_, want) in enumerate(lines):
        have = got[i]
        assert (None if have is None else tuple(have)) == want, lines[i][0]


def test_parse_null_line(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(parse_click_line(F.col("v"))).first()[0] is None


def test_bucket_paths_agree(spark):
    from clickweave.functions.order import bucket_of, with_bucket

    values = spark.range(0, 20_000).select((F.xxhash64("id") % 10**15).alias("v")).union(
        spark.createDataFrame([(None,)], "v bigint")
    )
    small = list(range(-10**15, 10**15, 2 * 10**15 // 50))
    large = list(range(-10**15, 10**15, 2 * 10**15 // 512))
    for bounds in (small, large):
        got = with_bucket(values, "v", bounds, "b").withColumn("want", bucket_of("v", bounds))
        assert got.filter(~F.col("b").eqNullSafe(F.col("want"))).count() == 0
