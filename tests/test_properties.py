"""Property checks: random inputs against plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from layerline.functions.dates import date_with_format, iso_date
from layerline.functions.names import clean_name, clean_name_column
from layerline.sources import feed as feeds


def python_iso_date(text):
    if text is None:
        return None
    stripped = text.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", stripped)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def python_dmy_date(text):
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


date_like = st.one_of(
    st.builds(
        lambda y, m, d, sep, pad: f"{pad}{y:04d}{sep}{m}{sep}{d}{pad}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
        st.sampled_from(["-", "/", "."]), st.sampled_from(["", " ", "\t", "  "]),
    ),
    st.builds(
        lambda y, m, d, zm, zd: f"{d:0{zd}d}/{m:0{zm}d}/{y:04d}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(1, 2), st.integers(1, 2),
    ),
    st.text(alphabet="0123456789-/ ab", max_size=12),
    st.none(),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_like, min_size=1, max_size=300))
def test_date_text_rules(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", iso_date("t").alias("iso"), date_with_format("t").alias("dmy")).collect()
    for r in got:
        assert r.iso == python_iso_date(texts[r.i]), texts[r.i]
        assert r.dmy == python_dmy_date(texts[r.i]), texts[r.i]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" /()ºaN°_.Ç", max_size=10), min_size=1, max_size=100))
def test_clean_name_in_spark_equals_python(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    for r in df.select("i", clean_name_column("n").alias("c")).collect():
        assert r.c == clean_name(names[r.i])


def test_feed_parse_happens_once_per_use(spark):
    df = spark.createDataFrame([(None, b"{}", "t", 0, 0, None, 0)], feeds.FEED_SCHEMA)
    plan = feeds.well_formed(df)._jdf.queryExecution().executedPlan().toString()
    # One projection holds the parse (its two mentions share one evaluation there); a
    # filter pushed into it would copy the parse into every field check instead.
    assert plan.count("parseJson") <= 2


# Random scripts of row changes against a plain-Python model of the table.
ROW = st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]))
OPS = st.lists(
    st.one_of(
        st.tuples(st.just("update"), st.integers(0, 6)),
        st.tuples(st.just("delete"), st.integers(0, 6)),
        st.tuples(st.just("merge"), st.lists(st.tuples(st.integers(0, 9), st.sampled_from(["x", "y"])), max_size=3,
                                             unique_by=lambda t: t[0])),
    ),
    min_size=1,
    max_size=4,
)


def model_apply(rows, op):
    kind, arg = op
    if kind == "update":
        hit = [r for r in rows if r[0] is not None and r[0] >= arg]
        return ([(r[0], "u", r[2]) if r in hit else r for r in rows], bool(hit))
    if kind == "delete":
        kept = [r for r in rows if not (r[0] is not None and r[0] >= arg)]
        return kept, len(kept) != len(rows)
    source = dict(arg)
    out = [(r[0], source[r[0]], r[2]) if r[0] in source else r for r in rows]
    present = {r[0] for r in rows}
    out += [(k, v, None) for k, v in arg if k not in present]
    return out, bool(arg)


@settings(max_examples=4, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=8), OPS, st.booleans())
def test_row_changes_follow_a_plain_model(spark, tmp_path_factory, rows, ops, partitioned):
    from layerline.tables import VersionedTable

    table = VersionedTable(spark, str(tmp_path_factory.mktemp("model")))
    schema = "k int, s string, p int"
    table.write(spark.createDataFrame(rows, schema), partition_by=["p"] if partitioned else [])
    versions = [sorted(rows, key=repr)]
    for op in ops:
        kind, arg = op
        if kind == "update":
            commit = table.update(f"k >= {arg}", {"s": "'u'"})
        elif kind == "delete":
            commit = table.delete(f"k >= {arg}")
        else:
            commit = table.merge(spark.createDataFrame(arg, "k int, s string"), ["k"], ["s"])
        new_rows, changed = model_apply(versions[-1], op)
        assert (commit is not None) == changed
        if changed:
            versions.append(sorted(new_rows, key=repr))
    for v, want in enumerate(versions):
        assert sorted(map(tuple, table.read(version=v).collect()), key=repr) == want
