from saleslake.functions import dates as D
from saleslake.operators import graph as G

VERTICES = "id bigint, name string, role string"
EDGES = "src bigint, dst bigint, label string"


def graph(spark, extra_vertices=(), extra_edges=()):
    vertices = [(1, "A", "r"), (2, "B", "r"), (3, "C", "r"), (4, "D", "r"), *extra_vertices]
    edges = [(1, 2, "x"), (1, 3, "x"), (2, 3, "x"), (3, 4, "x"), *extra_edges]
    return spark.createDataFrame(vertices, VERTICES), spark.createDataFrame(edges, EDGES)


def test_small_graph(spark):
    v, e = graph(spark)
    assert G.triplets(v, e).count() == 4
    assert {r.id: r.degree for r in G.degrees(e).collect()} == {1: 2, 2: 2, 3: 3, 4: 1}
    assert {r.id: r.out_degree for r in G.out_degrees(e).collect()} == {1: 2, 2: 1, 3: 1}


def test_defaults_loops_and_parallel_edges(spark):
    v, e = graph(spark, [(5, "E", "r"), (2, "A", None)], [(4, 9, "x"), (2, 2, "x"), (1, 2, "x")])
    built = {r.id: (r.name, r.role, r.is_default) for r in G.build_vertices(v, e).collect()}
    assert built[9] == ("Unknown", "Missing", True) and built[5] == ("E", "r", False)
    assert built[2] == ("A", None, False)
    assert {r.id: r.degree for r in G.degrees(e).collect()} == {1: 3, 2: 5, 3: 3, 4: 2, 9: 1}
    text = {r.dst: r.text for r in G.triplets(v, e).where("src = 4").collect()}
    assert text[9] == "D (r) -- x --> Unknown (Missing)"
    assert {r.id: r.attr for r in G.map_vertices(G.build_vertices(v, e)).collect()}[9] == "UNKNOWN"


def test_quarter_begin_cases(spark):
    inputs = ["20190331", "20190401", "20191231", "201909", None, "2019-09-27", "20190001", "20191301", "2019", "abcdef"]
    df = spark.createDataFrame([(x,) for x in inputs], "d string")
    got = [r.q for r in df.select(D.quarter_begin(df.d).alias("q")).collect()]
    assert got == ["20190101", "20190401", "20191001", "20190701", None, "20190101", "20190101", "20200101", None, None]
    D.register_sql_functions(spark)
    df.createOrReplaceTempView("quarter_inputs")
    sql = [r.q for r in spark.sql("SELECT quarter_begin(d) AS q FROM quarter_inputs").collect()]
    assert sql == got


def test_interval_list_cases(spark):
    spans = spark.createDataFrame([
        (1, "20200227", "yyyyMMdd", "2020-03-01", "yyyy-MM-dd"),
        (2, "20200305", "yyyyMMdd", "20200301", "yyyyMMdd"),
        (3, None, "yyyyMMdd", "20200301", "yyyyMMdd"),
        (4, "2020-01-01 12:00:00", "yyyy-MM-dd HH:mm:ss", "2020-01-03 00:00:00", "yyyy-MM-dd HH:mm:ss"),
        (5, "20190230", "yyyyMMdd", "20190301", "yyyyMMdd"),
        (6, "201903", "yyyyMM", "20190302", "yyyyMMdd")],
        "span_id bigint, start_date string, start_fmt string, end_date string, end_fmt string")
    days = D.expand_spans(spans).orderBy("span_id", "day_no").collect()
    by_span = {}
    for r in days:
        by_span.setdefault(r.span_id, []).append(r.day)
    assert by_span[1] == ["20200227", "20200228", "20200229", "20200301"]
    assert by_span[4] == ["2020-01-01 12:00:00", "2020-01-02 12:00:00"]
    assert by_span[6] == ["201903", "201903"]
    assert 2 not in by_span and 3 not in by_span and 5 not in by_span
    assert [r.span_id for r in D.unparsable_spans(spans).collect()] == [5]
    D.register_sql_functions(spark)
    spans.createOrReplaceTempView("spans_case")
    sql = spark.sql("SELECT s.span_id, d.day_no, d.col1 FROM spans_case s, "
                    "LATERAL interval_list(s.start_date, s.start_fmt, s.end_date, s.end_fmt) d").collect()
    assert sorted((r.span_id, r.day_no, r.col1) for r in sql) == sorted((r.span_id, r.day_no, r.day) for r in days)
