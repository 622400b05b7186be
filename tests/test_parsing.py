"""Export cell parsing, fingerprints and normalisation on hand-made rows."""

from datetime import date

from pyspark.sql import functions as F

from rosterflow.functions.identity import fingerprint
from rosterflow.functions.parsing import export_date, marital_status, yes_no
from rosterflow.operators.normalize import normalize_export, select_pull
from tests.builders import EARLIER, PULL, export


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_yes_no(spark):
    values = [" YES ", "no", "y", "", None, "\tNo\n", "y es", "N/A", "true", "1", "Yes"]
    assert one_col(spark, values, yes_no) == [True, False, None, None, None, False, None, None, None, None, True]


def test_export_dates(spark):
    d = date(2011, 3, 7)
    good = ["7 Mar 2011", "2011-3-7", "3/7/2011", "2011-03-07", "03/07/2011", " 7  MAR  2011 "]
    bad = ["17 March 2011", "31 Feb 2011", "3/7/11", "2019-13-40", "junk", "", None, "7 Mar 11"]
    assert one_col(spark, good, export_date) == [d] * len(good)
    assert one_col(spark, bad, export_date) == [None] * len(bad)
    assert one_col(spark, ["29 Feb 2012", "29 Feb 2011"], export_date) == [date(2012, 2, 29), None]


def test_marital_status_takes_first_true_flag(spark):
    df = spark.createDataFrame([(True, None, None, True), (None, False, True, True), (None, None, None, None)],
                               "m boolean, w boolean, d boolean, s boolean")
    got = [r[0] for r in df.select(marital_status("m", "w", "d", "s")).collect()]
    assert got == ["Married", "Divorced", None]


def test_fingerprint_example(spark):
    df = spark.createDataFrame([("a", None, True, date(2011, 3, 17))], "a string, b string, c boolean, d date")
    assert df.select(fingerprint(["a", "b", "c", "d"])).first()[0] == "49a22e61f98c1c2346fec68f19d6de85"


def test_normalize_drops_nameless_rows_and_defaults_household(spark):
    rows = export(spark, [
        {"full_name": None},
        {"full_name": ""},
        {"full_name": "  "},
        {"full_name": "O'Brien, Ann", "head_of_house_and_spouse": ""},
        {"full_name": "Lee, Bo", "head_of_house_and_spouse": "Lee, Bo & Cy", "is_married": "Yes",
         "is_single": "yes", "birth_date_1_jan_1990": "7 Mar 2011", "address_postal_code": "",
         "individual_phone": " 555 "},
    ])
    out = {r.full_name: r for r in normalize_export(select_pull(rows)).collect()}
    assert set(out) == {"  ", "O'Brien, Ann", "Lee, Bo"}
    assert out["O'Brien, Ann"].household_name == "O'Brien, Ann"
    lee = out["Lee, Bo"]
    assert (lee.household_name, lee.marital_status, lee.is_single, lee.birth_date, lee.zip, lee.individual_phone) == (
        "Lee, Bo & Cy", "Married", True, date(2011, 3, 7), None, " 555 ")


def test_select_pull_keeps_one_copy_and_latest_pull(spark):
    latest = export(spark, [{"full_name": "A"}, {"full_name": "B"}])
    copy = export(spark, [{"full_name": "A"}])
    older = export(spark, [{"full_name": "C"}], pulled_at=EARLIER, source_file="old.xlsx")
    rows = select_pull(latest.unionByName(copy).unionByName(older))
    assert sorted(r.full_name for r in rows.collect()) == ["A", "B"]
    assert rows.select(F.max("pulled_at")).first()[0].timestamp() == PULL.timestamp()


def _python_date(s):
    """Plain-Python reading of the three export date formats, for comparison."""
    import re
    from datetime import date as d
    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    for pattern, order in ((r"(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})", "dmy"), (r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"),
                           (r"(\d{1,2})/(\d{1,2})/(\d{4})", "mdy")):
        m = re.fullmatch(pattern, t, re.ASCII)
        if not m:
            continue
        a, b, c = m.groups()
        if order == "dmy":
            if b.lower() not in months:
                return None
            y, mo, dd = int(c), months.index(b.lower()) + 1, int(a)
        elif order == "ymd":
            y, mo, dd = int(a), int(b), int(c)
        else:
            y, mo, dd = int(c), int(a), int(b)
        try:
            return d(y, mo, dd)
        except ValueError:
            return None
    return None


def test_parsers_agree_with_python_on_random_cells(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    space = st.sampled_from(["", " ", "  ", "\t", "\n"])
    day = st.integers(0, 32).map(str) | st.sampled_from(["07", "00", "123"])
    month = st.sampled_from(["Mar", "MAR", "mar", "Sept", "Feb", "xyz", "Dec"])
    year = st.sampled_from(["2011", "2012", "11", "99999", "1900"])
    num = st.integers(0, 13).map(str) | st.sampled_from(["02", "003"])
    cell = st.one_of(
        st.tuples(space, day, st.sampled_from([" ", "  ", "\t"]), month, st.just(" "), year, space).map("".join),
        st.tuples(space, year, st.just("-"), num, st.just("-"), day, space).map("".join),
        st.tuples(space, num, st.just("/"), day, st.just("/"), year, space).map("".join),
        st.sampled_from(["", "junk", None, "yes", " No ", "y", "YES\n", "n o"]),
    )

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(cell, min_size=50, max_size=200))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        rows = df.select("s", export_date("s").alias("d"), yes_no("s").alias("f")).collect()
        for r in rows:
            assert r.d == _python_date(r.s), r.s
            word = None if r.s is None else r.s.strip(" \t\n\r\f\v").lower()
            assert r.f == {"yes": True, "no": False}.get(word), r.s

    check()
