import datetime as dt

from pyspark.sql import functions as F

from quarry.llm import url_lists as U


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


ENTRIES = [
    ("spam", "bad.example", "block", "add", day(10)), ("spam", "bad.example", "block", "remove", day(50)),
    ("spam", "Bad.example/", "block", "add", day(200)), ("ok", "good.bad.example", "allow", "add", day(0)),
    ("spam", "good.bad.example/x/y", "block", "add", day(20)), ("spam", "day.example", "block", "add", day(5)),
    ("spam", "day.example", "block", "remove", day(5)), ("spam", None, "block", "add", day(0)), ("spam", "z", "block", "add", None),
]


def expected(url, when):
    """Replays the lists day by day."""
    if not url or "://" not in url or when is None:
        return False, 0
    host, _, path = url.lower().split("://")[1].partition("/")
    host = host.split("@")[-1].split(":")[0]
    state = {}
    for name, pattern, verdict, action, since in sorted((e for e in ENTRIES if e[1] and e[4]), key=lambda e: (e[4], e[3] == "add")):
        if since <= when:
            state[name, pattern.lower().rstrip("/"), verdict] = action == "add"
    active = []
    for (_, pattern, verdict), on in state.items():
        name, _, start = pattern.partition("/")
        whole = path.split("?")[0].split("#")[0]
        matches = (host == name and f"{whole}/".startswith(f"{start}/")) if start else f".{host}".endswith(f".{name}")
        if on and matches:
            active.append((len(pattern), verdict == "block"))
    return max(active, default=(0, False))[1], len(active)


def test_lists_hold_as_of_the_fetch_date(spark):
    urls = ["http://bad.example", "https://u@www.BAD.example:80/a?b", "http://good.bad.example/x", "http://good.bad.example/x/y/z#f",
            "http://good.bad.example/x/yy", "http://notbad.example/", "http://day.example/", "no url", "", None]
    rows = [(i, u, day(n) if n >= 0 else None) for i, u in enumerate(urls) for n in (-1, 0, 5, 9, 10, 20, 49, 50, 199, 200, 400)]
    captures = spark.createDataFrame(rows + rows[:5], "page_id long, url string, fetched_on date").withColumn("pattern", F.lit("clash"))
    entries = spark.createDataFrame(ENTRIES, "list_name string, pattern string, verdict string, action string, entry_date date")
    found = U.judge_captures(captures, entries).collect()
    assert len(found) == len(rows) + 5
    for r in found:
        assert (r.blocked, r.n_entries) == expected(r.url, r.fetched_on), r
    clash = captures.withColumns({"blocked": F.lit("x"), "n_entries": F.lit("y")})
    assert U.judge_captures(clash, entries).columns == U.judge_captures(captures, entries).columns
    assert not any(r.blocked for r in U.judge_captures(captures, entries.limit(0)).collect())
    assert U.judge_captures(captures.limit(0), entries).count() == 0
