"""Page extraction: a golden case and an independent parser over real pages."""

import datetime as dt
from html.parser import HTMLParser

from pyspark.sql import functions as F

from pitchlake.operators.pages import Listing
from pitchlake.plans import pages as page_plans
from pitchlake.sources.schemas import PAGE_TARGETS, RESULT_PAGES

# Two made-up pages of one saved listing; page 2 continues the 10 Apr section.
PAGE_1 = (
    '<table><tbody><tr class="deactivate"><td><a>Outside - Before</a></td></tr></tbody></table>'
    '<div id="tournamentTable"><table class="main"><tbody>'
    '<tr class="odd deactivate"><td><a>No - Header</a></td><td><a>9.00</a></td><td><a>9.00</a></td><td><a>9.00</a></td></tr>'
    '<tr class="center nob-border"><th><span class="d">Today, 11 Apr</span></th></tr>'
    '<tr class="deactivate"><td><a href="/m">Santos FC - Bragantino</a></td><td><a>-</a></td><td><a>3.00</a></td><td><a>2.90</a></td></tr>'
    '<tr class="center nob-border"><th><span class="d">Yesterday, 10 Apr</span></th></tr>'
    '<tr class="table-dummyrow"><td>&nbsp;<br></td></tr>'
    '<tr class="odd deactivate"><td><a href="/l"><span class="live-odds-ico-prev"></span></a><a href="/m">'
    '<span class="bold">Sao Paulo</span> - Athletico-PR</a></td><td><a>1.80</a></td><td><a>3.40</a></td><td><a>4.75</a></td></tr>'
    '</tbody></table></div>'
    '<table><tbody><tr class="deactivate"><td><a>Outside - After</a></td></tr></tbody></table>'
    '<div id="pagination"><a><span>1</span></a><a><span>2</span></a><a><span>»</span></a><a><span>»|</span></a></div>')
PAGE_2 = (
    '<div id="tournamentTable"><table class="main"><tbody>'
    '<tr class="center nob-border"><th><span class="d">Yesterday, 10 Apr</span></th></tr>'
    '<tr class="deactivate"><td><a>Fortaleza - Cuiaba</a></td><td><a>1.70</a></td><td><a>3.50</a></td><td><a>5.50</a></td></tr>'
    '<tr class="center nob-border"><th><span class="d">09 Apr 2022</span></th></tr>'
    '<tr class="odd deactivate"><td><a>Atletico GO - <span class="bold">Flamengo RJ</span></a></td><td><a>4.10</a></td><td><a>3.30</a></td><td><a>1.95</a></td></tr>'
    '<tr class="deactivate"><td><a>Ceará - Botafogo RJ</a></td><td><a>2.20</a></td><td><a>3.10</a></td><td><a>3.50</a></td></tr>'
    '<tr class="deactivate"><td><a>America MG - Palmeiras</a></td><td><a>3.60</a></td><td><a>3.20</a></td><td><a>2.10</a></td></tr>'
    '<tr class="deactivate"><td><a>Two - Odds</a></td><td><a>3.60</a></td><td><a>3.20</a></td></tr>'
    '<tr class="deactivate"><td><a>Home vs Away</a></td><td><a>3.60</a></td><td><a>3.20</a></td><td><a>2.10</a></td></tr>'
    '</tbody></table></div>')
# A third page beyond the printed page count is ignored.
PAGE_3 = PAGE_2.replace("Fortaleza", "Ignored")


def golden(spark):
    when = dt.datetime(2022, 4, 12, 9, 0)
    pages = spark.createDataFrame([(1, 1, when, PAGE_1), (1, 2, when, PAGE_2), (1, 2, when, PAGE_2),
                                   (1, 3, when, PAGE_3)], RESULT_PAGES)
    targets = spark.createDataFrame([(1, dt.date(2022, 4, d)) for d in (11, 10, 9, 8)], PAGE_TARGETS)
    return Listing(pages), targets


def test_first_section_per_target(spark):
    listing, targets = golden(spark)
    got = sorted(tuple(r) for r in listing.target_odds(targets).collect())
    d = dt.date
    assert got == sorted([
        (1, d(2022, 4, 11), "Santos FC", "Bragantino", "-", "3.00", "2.90"),
        (1, d(2022, 4, 10), "Sao Paulo", "Athletico-PR", "1.80", "3.40", "4.75"),
        (1, d(2022, 4, 9), "Atletico GO", "Flamengo RJ", "4.10", "3.30", "1.95"),
        (1, d(2022, 4, 9), "Ceará", "Botafogo RJ", "2.20", "3.10", "3.50"),
        (1, d(2022, 4, 9), "America MG", "Palmeiras", "3.60", "3.20", "2.10"),
    ])


def test_all_sections_include_the_continued_day(spark):
    listing, targets = golden(spark)
    got = {(r["match_date"], r["home_team"]) for r in listing.target_odds(targets, all_sections=True).collect()}
    assert (dt.date(2022, 4, 10), "Fortaleza") in got
    assert (dt.date(2022, 4, 10), "Ignored") not in got
    first = {(r["match_date"], r["home_team"]) for r in listing.target_odds(targets).collect()}
    assert first <= got


def test_rejects_name_each_unreadable_game(spark):
    listing, _ = golden(spark)
    got = sorted((r["page_no"], r["row_no"]) for r in listing.rejects().collect())
    assert got == [(1, 1), (2, 7), (2, 8)]


class _Page(HTMLParser):
    """Independent reading of a listing page with the standard library parser."""

    def __init__(self, raw):
        super().__init__(convert_charrefs=False)
        self.raw = raw
        self.offsets = [0]
        for line in raw.split("\n"):
            self.offsets.append(self.offsets[-1] + len(line) + 1)
        self.depth = 0
        self.in_container = False
        self.rows = []
        self.anchor_start = None
        self.in_span = False
        self.pagination = False
        self.pager = []

    def pos(self):
        line, col = self.getpos()
        return self.offsets[line - 1] + col

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "div" and attrs.get("id") == "tournamentTable":
            self.in_container = True
        if tag == "div" and attrs.get("id") == "pagination":
            self.pagination = True
        if tag == "tr" and self.in_container:
            self.rows.append({"cls": attrs.get("class") or "", "anchors": [], "span": None})
        if tag == "a":
            self.anchor_start = self.pos() + len(self.get_starttag_text())
        if tag == "span" and self.in_container and self.rows and self.rows[-1]["span"] is None:
            self.in_span = True
            self.rows[-1]["span"] = ""

    def handle_endtag(self, tag):
        if tag == "table" and self.in_container:
            self.in_container = False
        if tag == "div" and self.pagination:
            self.pagination = False
        if tag == "a" and self.anchor_start is not None:
            inner = self.raw[self.anchor_start:self.pos()]
            if self.in_container and self.rows:
                self.rows[-1]["anchors"].append(inner)
            if self.pagination:
                self.pager.append(inner)
            self.anchor_start = None
        if tag == "span":
            self.in_span = False

    def handle_data(self, data):
        if self.in_span and self.rows:
            self.rows[-1]["span"] += data


MONTHS = {"Jan": 1, "Fev": 2, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Mei": 5, "Jun": 6, "Jul": 7, "Aug": 8,
          "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12}


def _date(text):
    if text is None:
        return None
    tokens = text.split(" ")
    if tokens[0] in ("Today,", "Yesterday,"):
        tokens = tokens[1:]
    if len(tokens) < 2 or tokens[1] not in MONTHS or not tokens[0].isdigit() or len(tokens[0]) > 2:
        return None
    try:
        return dt.date(2022, MONTHS[tokens[1]], int(tokens[0]))
    except ValueError:
        return None


def brute_force(pages, targets, everything=False):
    import re
    saved, stamps = {}, {}
    for p in pages:
        saved[(p["snapshot_id"], p["page_no"])] = p["html"]
        stamps[p["snapshot_id"]] = max(stamps.get(p["snapshot_id"], p["captured_at"]), p["captured_at"])
    totals = {}
    for (snap, page_no), html in saved.items():
        if page_no == 1:
            parser = _Page(html)
            parser.feed(html)
            if "pagination" in html and len(parser.pager) >= 3:
                text = re.sub(r"</?span\b[^>]*>", "", parser.pager[-3]).strip()
                totals[snap] = int(text) if text.lstrip("-").isdigit() else None
    sections, games, rejects = [], [], []
    for (snap, page_no), html in sorted(saved.items()):
        if totals.get(snap) is not None and page_no > totals[snap]:
            continue
        parser = _Page(html)
        parser.feed(html)
        section, date = 0, None
        for row_no, row in enumerate(parser.rows, 1):
            if row["cls"] == "center nob-border":
                section += 1
                date = _date(row["span"])
                sections.append((snap, page_no, section, date))
            elif "deactivate" in row["cls"]:
                anchors = row["anchors"]
                shift = 1 if anchors and "live-odds-ico-prev" in anchors[0] else 0
                rest = anchors[shift:]
                teams = rest[0].replace('<span class="bold">', "").replace("</span>", "") if rest else ""
                if len(rest) < 4 or " - " not in teams or section == 0 or date is None:
                    rejects.append((snap, page_no, row_no))
                    continue
                home, away = teams.split(" - ")[:2]
                odds = [re.sub(r"<[^>]*>", "", a) for a in rest[1:4]]
                games.append((snap, page_no, section, date, home, away, *odds, row_no, stamps[snap]))
    first = {}
    for snap, page_no, section, date in sections:
        key = (snap, date)
        first[key] = min(first.get(key, (page_no, section)), (page_no, section))
    if everything:
        return games
    wanted = {(t["snapshot_id"], t["target_date"]) for t in targets}
    out = [(g[0], g[3], *g[4:9]) for g in games
           if (g[0], g[3]) in wanted and first.get((g[0], g[3])) == (g[1], g[2])]
    return sorted(out), sorted(rejects)


def test_matches_an_independent_parser(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/result_pages.parquet").collect()
    targets = spark.read.parquet(f"{small_dir}/page_targets.parquet").collect()
    expected, expected_rejects = brute_force(pages, targets)
    got = sorted(tuple(r) for r in page_plans.odds_from_pages(spark, small_dir).collect())
    assert got == expected
    got_rejects = sorted((r["snapshot_id"], r["page_no"], r["row_no"])
                         for r in page_plans.page_rejects(spark, small_dir).collect())
    assert got_rejects == expected_rejects


def test_archive_keeps_one_row_per_game(spark, odd_dir):
    archive = page_plans.page_odds_archive(spark, odd_dir)
    keys = archive.groupBy("match_date", "home_team", "away_team").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert archive.where(F.col("match_date").isNull()).count() == 0


def render_page(games_by_day, page_no, pages_total):
    """Render made-up games as a listing page: a header per day, then its rows."""
    rows = []
    for day, games in games_by_day:
        rows.append(f'<tr class="center nob-border"><th colspan="3"><span class="datet">'
                    f'{day.day:02d} {["Jan", "Fev", "Mar", "Apr", "Mei", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"][day.month - 1]} 2022'
                    f'</span></th></tr>')
        for i, (home, away, odds, bold, icon) in enumerate(games):
            teams = f'<span class="bold">{home}</span> - {away}' if bold else f"{home} - {away}"
            lead = '<a href="#"><span class="live-odds-ico-prev"></span></a>' if icon else ""
            cells = "".join(f'<td class="odds-nowrp"><a href="">{o}</a></td>' for o in odds)
            rows.append(f'<tr class="{"odd " if i % 2 else ""}deactivate"><td class="table-time">18:00</td>'
                        f'<td class="name">{lead}<a href="/m/">{teams}</a></td>'
                        f'<td class="center table-score">1:0</td>{cells}</tr>')
    pager = ""
    if page_no == 1:
        links = "".join(f"<a><span>{n}</span></a>" for n in range(1, pages_total + 1))
        pager = f'<div id="pagination">{links}<a><span>&raquo;</span></a><a><span>&raquo;|</span></a></div>'
    return ('<html><body><div id="tournamentTable"><table class="table-main"><tbody>'
            + "".join(rows) + "</tbody></table></div>" + pager + "</body></html>")


def test_rendered_pages_round_trip(spark):
    import random
    rng = random.Random(7)
    names = ["Grêmio", "São Paulo", "Avaí", "Ceará", "Santos", "Cuiabá", "Goiás", "Bahia"]
    days = [dt.date(2022, 5, d) for d in range(20, 10, -1)]
    rendered, expected, when = [], set(), dt.datetime(2022, 5, 21, 9, 0)
    for snapshot in range(1, 6):
        chunks = [days[0:4], days[4:7], days[7:10]]
        for page_no, chunk in enumerate(chunks, 1):
            content = []
            for day in chunk:
                games = []
                for _ in range(rng.randint(0, 4)):
                    home, away = rng.sample(names, 2)
                    odds = tuple(f"{rng.uniform(1.1, 9):.2f}" for _ in range(3))
                    games.append((home, away, odds, rng.random() < 0.5, rng.random() < 0.3))
                    expected.add((snapshot, day, home, away, *odds))
                content.append((day, games))
            rendered.append((snapshot, page_no, when, render_page(content, page_no, len(chunks))))
    pages = spark.createDataFrame(rendered, RESULT_PAGES)
    targets = spark.createDataFrame([(s, d) for s in range(1, 6) for d in days], PAGE_TARGETS)
    got = {tuple(r) for r in Listing(pages).target_odds(targets).collect()}
    assert got == expected


def test_odds_drift_against_brute_force(spark, small_dir):
    from pitchlake.sources.tables import read_table
    listing = Listing(read_table(spark, small_dir, "result_pages"))
    games = listing.valid_games().collect()
    by_key = {}
    for g in games:
        by_key.setdefault((g["section_date"], g["home_team"], g["away_team"]), []).append(g)
    got = {(r["match_date"], r["home_team"], r["away_team"]): r for r in listing.drift().collect()}
    assert set(got) == set(by_key)
    for key, rows_ in by_key.items():
        first = min(rows_, key=lambda g: (g["captured_at"], g["snapshot_id"], g["page_no"], g["row_no"]))
        last = max(rows_, key=lambda g: (g["captured_at"], g["snapshot_id"], -g["page_no"], -g["row_no"]))
        r = got[key]
        assert r["captures"] == len({g["snapshot_id"] for g in rows_})
        assert (r["first_odd_home"], r["last_odd_away"]) == (first["odd_home"], last["odd_away"])


def test_all_sections_and_archive_match_the_independent_parser(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/result_pages.parquet").collect()
    targets = spark.read.parquet(f"{odd_dir}/page_targets.parquet").collect()
    games = brute_force(pages, targets, everything=True)
    wanted = {(t["snapshot_id"], t["target_date"]) for t in targets}
    # A page saved twice appears once among the saved pages of the brute force.
    expected_all = sorted((g[0], g[3], *g[4:9]) for g in games if (g[0], g[3]) in wanted)
    got_all = sorted(tuple(r) for r in page_plans.odds_all_sections(spark, odd_dir).collect())
    assert got_all == expected_all

    latest = {}
    for g in games:
        key = (g[3], g[4], g[5])
        rank = (g[10], g[0], -g[1], -g[9])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, (*key, *g[6:9], g[0]))
    expected_archive = sorted(v for _, v in latest.values())
    got_archive = sorted(tuple(r) for r in page_plans.page_odds_archive(spark, odd_dir).collect())
    assert got_archive == expected_archive


def test_gold_from_pages_pairs_page_odds_with_fixtures(spark, small_dir):
    from tests.helpers import sql_rows
    from pitchlake.plans.silver import SILVER_FIXTURES_SQL
    pages = spark.read.parquet(f"{small_dir}/result_pages.parquet").collect()
    targets = spark.read.parquet(f"{small_dir}/page_targets.parquet").collect()
    page_odds, _ = brute_force(pages, targets)
    aliases = {r["alias"]: r["canonical"] for r in spark.read.parquet(f"{small_dir}/team_aliases.parquet").collect()}
    odds = [(aliases.get(h, h), aliases.get(a, a), *o) for _, _, h, a, *o in page_odds]
    fixtures = sql_rows(small_dir, SILVER_FIXTURES_SQL)
    expected = sorted(
        (f[1], f[3], f[4], o[2], o[3], o[4], f[7], f[8], f[5], f[6])
        for f in fixtures for o in odds if f[3] is not None and f[4] is not None and (f[3], f[4]) == (o[0], o[1]))
    got = sorted((tuple(r) for r in page_plans.gold_from_pages(spark, small_dir).collect()), key=repr)
    assert got == sorted(expected, key=repr)


def test_odds_source_diff_against_independent_sides(spark, small_dir):
    from tests.helpers import sql_rows
    from pitchlake.plans.audits import odds_source_diff
    from pitchlake.plans.silver import SILVER_ODDS_SQL
    pages = spark.read.parquet(f"{small_dir}/result_pages.parquet").collect()
    targets = spark.read.parquet(f"{small_dir}/page_targets.parquet").collect()
    page_odds, _ = brute_force(pages, targets)
    aliases = {r["alias"]: r["canonical"] for r in spark.read.parquet(f"{small_dir}/team_aliases.parquet").collect()}
    sides = {}
    for _, day, home, away, *odds in page_odds:
        home, away = aliases.get(home, home), aliases.get(away, away)
        if home is not None and away is not None:
            sides.setdefault((day, home, away), (set(), set()))[0].add(tuple(odds))
    days = {key[0] for key in sides}
    for home, away, *odds, process_date in sql_rows(small_dir, SILVER_ODDS_SQL):
        day = process_date - dt.timedelta(days=1)
        if day in days and home is not None and away is not None:
            sides.setdefault((day, home, away), (set(), set()))[1].add(tuple(odds))

    def status(p, r):
        if not r:
            return "pages_only"
        if not p:
            return "rows_only"
        return "equal" if p == r else "differ"

    expected = sorted((*key, status(*sets)) for key, sets in sides.items())
    got = sorted(tuple(r) for r in odds_source_diff(spark, small_dir).collect())
    assert got == expected


def test_odds_drift_against_the_independent_parser(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/result_pages.parquet").collect()
    games = brute_force(pages, [], everything=True)
    groups = {}
    for g in games:
        groups.setdefault((g[3], g[4], g[5]), []).append(g)
    expected = {}
    for key, found in groups.items():
        first = min(found, key=lambda g: (g[10], g[0], g[1], g[9]))
        last = max(found, key=lambda g: (g[10], g[0], -g[1], -g[9]))
        expected[key] = (len({g[0] for g in found}), *first[6:9], *last[6:9])
    got = {(r["match_date"], r["home_team"], r["away_team"]):
           (r["captures"], r["first_odd_home"], r["first_odd_draw"], r["first_odd_away"],
            r["last_odd_home"], r["last_odd_draw"], r["last_odd_away"])
           for r in page_plans.odds_drift(spark, odd_dir).collect()}
    assert got == expected
