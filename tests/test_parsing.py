"""Line rules on hand-made rows, including odd ones, against plain Python."""

from pyspark.sql import functions as F

from rillet.functions.parsing import pair_error, pair_key, parse_int, parse_pair_value, render_pair, upper_line, words


def python_words(line):
    if line == "":
        return [""]
    t = line.rstrip(" ")
    return t.split(" ") if t else []


def python_int(line):
    import re
    if not re.fullmatch(r"[+-]?[0-9]+", line) or not line.isascii():
        return None
    v = int(line)
    return v if -2**31 <= v < 2**31 else None


def python_pair(line):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 2:
        return None, "missing_field"
    v = python_int(fields[1])
    return ((fields[0], v), None) if v is not None else (None, "not_integer")


LINES = ["a b", "a  b", " a", "a ", "a  ", "", " ", "   ", "a\tb", "a\t ", "a b\r", " x y", "x​y",
         "5", "+5", "-5", "007", "-0", "2147483647", "-2147483648", "2147483648", "-2147483649", " 5", "5 ",
         "5\n", "12\r", "5.0", "1e3", "abc", "+", "-", "５", "٥", "0x1F", "1,000",
         "a,1", "a,1,z", ",1", "a", "a,", ",", "a,,1", "a, 1", "\"a,b\",1", "a;1", " a,1", "A,5", "k,5,",
         "k,5\r", "k,5.5", ",,5", "x,2147483648", "straße é ı i ﬁ 中 ǅ", "café café"]


def test_words_match_python(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = {r.line: r.w for r in df.select("line", words(F.col("line")).alias("w")).collect()}
    for line in LINES:
        assert got[line] == python_words(line), line


def test_integer_rule(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = {r.line: r.n for r in df.select("line", parse_int(F.col("line")).alias("n")).collect()}
    for line in LINES:
        assert got[line] == python_int(line), line


def test_pair_rule(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    rows = df.select("line", pair_key(F.col("line")).alias("k"), parse_pair_value(F.col("line")).alias("v"),
                     pair_error(F.col("line")).alias("e")).collect()
    for r in rows:
        want, err = python_pair(r.line)
        assert r.e == err, r.line
        if want is not None:
            assert (r.k, r.v) == want, r.line
        else:
            assert r.v is None, r.line


def test_upper_is_full_unicode_mapping(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    for r in df.select("line", upper_line(F.col("line")).alias("u")).collect():
        assert r.u == r.line.upper(), r.line
    assert df.sparkSession.createDataFrame([("straße ﬁ ı ǅ",)], "l string").select(
        upper_line(F.col("l"))).first()[0] == "STRASSE FI I Ǆ"


def test_render_pair(spark):
    df = spark.createDataFrame([("a", 2), ("", 5), ("k", -3)], "key string, n int")
    assert [r[0] for r in df.select(render_pair(F.col("key"), F.col("n"))).collect()] == ["(a,2)", "(,5)", "(k,-3)"]
