"""Charts from overlapping files, against a replay file by file."""

import datetime as dt
import random

from marquee.operators.chart import cast_chart
from marquee.operators.revisions import chart_at, chart_history, current_chart
from marquee.plans.refresh import publish_chart

LINE = ("file_name string, line_no long, date string, rank string, title string, gross_eur string, admissions string, "
        "cinemas string, avg_per_cinema_eur string, total_gross_eur string, source string, written_at timestamp_ntz")
START = dt.datetime(2024, 2, 1)


def line(name, no, day, rank, title, gross, source, hours):
    return (name, no, day, rank, title, gross, None, "5", None, None, source, START + dt.timedelta(hours=hours))


def made_up_lines():
    """Ten files that restate three days, with unusable values, repeats and equal times."""
    dice, out = random.Random(2), []
    for f in range(10):
        for no in range(14):
            hours = f // 2 * 3 + (no == 0)
            out.append(line(f"f{f}", no, dice.choice(["2024-01-01", "2024-01-02", "2024-01-03", "x", None]),
                            dice.choice(["1", "2", "3", "0", "11", None]), dice.choice(["Uno", "Due", "Due", " \t", None]),
                            dice.choice(["10", "10", "20", "-1", None]), dice.choice([None, "", "cineguru ", "CINETEL", "ALTRO"]), hours))
    return out + out[::3]


def replay(lines, until=None):
    """The chart after each file in order of time and name."""
    times, days = {}, {}
    for row in lines:
        times[row[0]] = max(times.get(row[0], row[-1]), row[-1])
    for name in sorted(times, key=lambda n: (times[n], n)):
        if until and times[name] > until:
            break
        stated = {}
        for row in sorted((r for r in lines if r[0] == name), key=lambda r: r[1]):
            _, _, day, rank, title, gross, *_, source, _ = row
            source = (source or "").strip().upper() or "CINEGURU"
            if (day or "x") != "x" and rank in ("1", "2", "3") and (title or "").strip() and gross in ("10", "20") and source != "ALTRO":
                stated.setdefault((day, source), {}).setdefault(int(rank), (title, int(gross)))
        days |= stated
    return {(*key, rank, *values) for key, ranks in days.items() for rank, values in ranks.items()}


def plain(chart):
    return {(str(r.date), r.source, r["rank"], r.title, r.gross_eur) for r in chart.collect()}


def test_chart_and_history_equal_the_replay(spark):
    lines = made_up_lines()
    cast = cast_chart(spark.createDataFrame(lines[::-1], LINE)).persist()
    assert plain(current_chart(cast)) == replay(lines) and current_chart(cast).count() == len(replay(lines))
    history = chart_history(cast).persist()
    assert history.count() == history.select("date", "source", "rank", "known_from").distinct().count()
    for hours in (-1, 0, 1, 4, 6, 7, 100):
        at = START + dt.timedelta(hours=hours)
        assert plain(chart_at(history, at)) == plain(current_chart(cast, at)) == replay(lines, at)


def test_a_rank_that_returns_has_two_rows(spark):
    day = "2024-01-01"
    lines = [line("a", 1, day, "1", "Uno", "5", None, 0), line("a", 2, day, "2", "Due", "4", None, 0),
             line("b", 1, day, "1", "Uno", "5", None, 1), line("c", 1, day, "1", "Uno", "5", None, 2), line("c", 2, day, "2", "Due", "4", None, 2)]
    found = chart_history(cast_chart(spark.createDataFrame(lines, LINE))).orderBy("rank", "known_from").collect()
    hour = dt.timedelta(hours=1)
    assert [(r["rank"], r.known_from, r.known_to) for r in found] == [
        (1, START, None), (2, START, START + hour), (2, START + 2 * hour, None)]


def test_published_chart_and_quarantine(spark, tmp_path):
    lines = [line("a", 1, "2024-01-01", "1", "Uno", "5", None, 0), line("a", 2, "2024-01-01", "12", "Due", "4", None, 0),
             line("a", 3, "2024-01-01", "2", "Tre", "n.d.", None, 0)]
    out = [str(tmp_path / x) for x in ("chart", "bad")]
    publish_chart(spark.createDataFrame(lines, LINE), *out)
    assert publish_chart(spark.createDataFrame(lines, LINE), *out).count() == 1
    assert {(r["rank"], r.gross_eur, r.reason) for r in spark.read.parquet(out[1]).collect()} == {
        ("12", "4", "rank"), ("2", "n.d.", "gross_eur")}
