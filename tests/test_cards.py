import datetime as dt
import random

from wanderlog.operators import cards as CA
from wanderlog.sources.tables import RAW_HISTORY

# Cards below are made up for the test, in the layout of an activity export.
PREAMBLE = '<html><body><div class="page">\n'
CARD_1 = ('<div class="outer-cell"><div class="header-cell"><p>Analytics<br></p></div>\n'
          '<div class="content-cell">Visite <a href="https://r.example/url?q=https://a.example/p'
          '&amp;usg=1">A</a><br>3 mai 2025, 10:00:00 CEST</div>\n'
          '<div class="content-cell"><b>Produits :</b><br>&emsp;Analytics</div></div>\n')
CARD_2 = ('<div class="outer-cell"><div class="header-cell"><p>Vidéo</p></div>\n'
          '<div class="content-cell">Vous avez regardé <a href="https://www.vidtube.example/watch?v=x1">'
          'Thé &amp; café</a><br>\n<a href="https://www.vidtube.example/channel/c1">Chaîne</a><br>'
          '4 août 2025, 21:05:09 CEST</div></div>\n')
CARD_NO_LINK = ('<div class="outer-cell cell"><div class="content-cell">A utilisé Boutique<br>'
                '14 juil. 2024, 08:01:02 CET</div></div>')
CARD_SHORT = '<div class="outer-cell"><div class="content-cell">Vous avez recherché</div></div>'
CARD_NO_CHANNEL = ('<div class="outer-cell"><div class="content-cell">Vous avez regardé '
                   '<a href="https://www.vidtube.example/watch?v=z">Z</a><br><a name="c">Grand</a>'
                   '<br>1 janv. 2025, 00:00:01 CET</div></div>')
CARD_REDIRECT_NO_AMP = ('<div class="outer-cell"><div class="content-cell">Visité '
                        '<a href="https://r.example/url?q=https%3A%2F%2Fb.example">B</a></div></div>')


def _exports(spark, html, file_name="x/Vidtube/a.html"):
    rows = [(file_name, 0, html, None), (file_name, 0, html, None)]  # a repeated export row
    return spark.createDataFrame(rows, "file_name string, fragment_no int, html string, "
                                       "uploaded_at timestamp_ntz")


def test_cards_split_and_activity_log(spark):
    html = PREAMBLE + CARD_1 + CARD_2 + CARD_NO_LINK + CARD_SHORT + CARD_REDIRECT_NO_AMP
    cards = CA.read_activity_cards(_exports(spark, html))
    assert [r.card_no for r in cards.orderBy("card_no").collect()] == [0, 1, 2, 3, 4]
    log = {r.card_no: r for r in CA.card_fields(cards).collect()}
    assert (log[0].Header, log[0].URL, log[0].Datetime, log[0].Product) == \
        ("Analytics", "https://a.example/p", "mai 2025, 10:00:00 CEST", "Produits : Analytics")
    assert (log[1].Header, log[1].URL, log[1].Datetime, log[1].Product) == \
        ("Vidéo", "https://www.vidtube.example/watch?v=x1", "août 2025, 21:05:09 CEST", "")
    assert (log[2].Header, log[2].URL, log[2].Datetime) == ("", "", "juil. 2024, 08:01:02 CET")
    assert log[3].Datetime == ""
    assert log[4].URL == "https://r.example/url?q=https%3A%2F%2Fb.example"
    five = {r.card_no: r.Datetime for r in CA.card_fields(cards, n_tokens=5).collect()}
    assert five[0] == "3 mai 2025, 10:00:00 CEST"


def test_video_fields(spark):
    html = PREAMBLE + CARD_1 + CARD_2 + CARD_NO_LINK + CARD_SHORT + CARD_NO_CHANNEL
    videos = {r.card_no: r for r in CA.parse_video_history(_exports(spark, html)).collect()}
    assert sorted(videos) == [1, 4]
    v = videos[1]
    assert (v.Date, v.Time, v.Action, v.Title, v.Channel, v.URL) == (
        "4 août 2025", "21:05:09", "Watched", "Thé & café", "Chaîne",
        "https://www.vidtube.example/watch?v=x1")
    assert (videos[4].Channel, videos[4].Date) == ("Unknown", "1 janv. 2025")
    cards = CA.tokenized(CA.read_activity_cards(_exports(spark, html)))
    actions = {r.card_no: r.a for r in cards.select("card_no", CA.action_expr().alias("a")).collect()}
    assert actions == {0: "Unknown", 1: "Watched", 2: "Unknown", 3: "Searched", 4: "Watched"}
    date, time = CA.date_time_exprs()
    stamps = {r.card_no: (r.d, r.t) for r in cards.select("card_no", date.alias("d"),
                                                            time.alias("t")).collect()}
    assert stamps[2] == ("14 juil. 2024", "08:01:02") and stamps[3] == ("", "")
    date, time = CA.date_time_exprs(year=2025, zone="CEST")
    narrowed = {r.card_no: r.d for r in cards.select("card_no", date.alias("d")).collect()}
    assert narrowed[1] == "4 août 2025" and narrowed[2] == "" and narrowed[4] == ""


def test_only_video_folder_is_parsed(spark):
    assert CA.parse_video_history(_exports(spark, PREAMBLE + CARD_2, "x/Activite/a.html")).count() == 0


def test_first_header_cell_and_comments(spark):
    """A header comes from the first header cell alone, and a comment parts two text nodes."""
    html = ('<div class="outer-cell"><div class="header-cell"><b>x</b></div><div class="header-cell"><p>Later</p></div>'
            '<div class="content-cell">a<!-- c -->b 1 2</div></div>')
    row = CA.card_fields(CA.read_activity_cards(_exports(spark, html))).first()
    assert (row.Header, row.Datetime) == ("", "a b 1 2")


def _stamped(stamp):
    return ('<div class="outer-cell"><div class="header-cell"><p>App</p></div><div class="content-cell">Visité '
            f'<a href="https://a.example/{stamp}">A</a><br>{stamp}</div></div>')


def test_stamps_become_utc(spark):
    stamps = {
        "1 août 2025, 01:05:09 CEST": dt.datetime(2025, 7, 31, 23, 5, 9),
        "31 DÉC 2024, 00:30:00 CET": dt.datetime(2024, 12, 30, 23, 30), "29 févr. 2024, 12:00:00 CET": dt.datetime(2024, 2, 29, 11),
        "29 févr. 2025, 12:00:00 CET": None, "1 mai 2025, 24:00:00 CEST": None, "1 mai 2025, 10:00:60 CEST": None,
        "1 may 2025, 10:00:00 CEST": None, "1 mai 2025, 10:00:00 UTC": None, "": None,
    }
    visits = spark.createDataFrame([], RAW_HISTORY)
    cards = CA.read_activity_cards(_exports(spark, "".join(map(_stamped, stamps)), "x/Activite/a.html"))
    rows = CA.activity_timeline(visits, cards).collect()
    assert {r["url"].removeprefix("https://a.example/"): r["datetime"] for r in rows} == stamps
    assert {(r["source"], r["title"]) for r in rows} == {("activity", "App")}


def test_videos_and_visits_on_the_timeline(spark):
    visits = spark.createDataFrame([(1, None, "", "u", None, None, None, None, None)], RAW_HISTORY)
    cards = CA.read_activity_cards(_exports(spark, CARD_1 + CARD_2))  # the first is no watch card
    assert sorted(map(tuple, CA.activity_timeline(visits, cards).collect())) == [
        ("browser", None, "", "u"),
        ("video", dt.datetime(2025, 8, 4, 19, 5, 9), "Thé & café", "https://www.vidtube.example/watch?v=x1")]


def test_nearest_visits_equal_all_pairs(spark):
    rng = random.Random(2)
    start = dt.datetime(2025, 1, 1)

    def some_time():
        return rng.choice([None] + [start + dt.timedelta(seconds=rng.randrange(12), microseconds=rng.choice([0, 500000]))] * 9)

    pages = ["https://a.example/p q", "https://b.example/+", None]
    encoded = {pages[0]: "HTTPS%3A%2F%2Fa.example%2Fp%20q", pages[1]: "https%3A%2F%2Fb.example%2F+"}
    visits = [(i, some_time(), None, rng.choice(pages), None, None, None, None, None) for i in range(30)]
    visits = [(i, t, n, u and u.replace("https://a", "HTTPS://a"), *rest) for i, t, n, u, *rest in visits]
    cards = [("video", some_time(), str(i), rng.choice([*pages, *encoded.values()])) for i in range(80)]
    found = CA.match_activity_to_visits(
        spark.createDataFrame(cards + [("browser", start, "no card", pages[1])],
                              "source string, datetime timestamp_ntz, title string, url string"),
        spark.createDataFrame(visits, RAW_HISTORY)).collect()
    decoded = {encoded[pages[0]]: "HTTPS://a.example/p q", encoded[pages[1]]: pages[1]}
    expected = {}
    for _, when, title, url in cards:
        near = [(abs(t - when), t, i) for i, t, _, u, *_ in visits if when and t and url and u == decoded.get(url, url)]
        _, t, visit_id = min(near, default=(None, None, None))
        expected[title] = (visit_id, t and int((t.replace(microsecond=0) - when.replace(microsecond=0)).total_seconds()))
    assert {r["title"]: (r["visit_id"], r["offset_seconds"]) for r in found} == expected and len(found) == len(cards)
    assert sum(v[0] is not None for v in expected.values()) > 20
