"""HTML, news and weather parsing on small pages and payloads built by hand.

All pages, names and payloads below are made up for these tests.
"""

import datetime as dt

from crease.operators import news, weather

LANDED = "id long, source string, kind string, ref_id string, page int, payload string, scraped_at timestamp"
NEWS = "id long, site string, url string, kind string, html string, published_at timestamp, fetched_at timestamp"
T0 = dt.datetime(2024, 4, 1, 10, 0)


def landed(spark, rows):
    return spark.createDataFrame([(i, s, k, r, 1, p, T0) for i, (s, k, r, p) in enumerate(rows)], LANDED)


def test_headlines_and_articles(spark):
    listing = ('<a class="story-card" href="/n/1"><h3> Star ruled out with hamstring </h3></a>'
               '<a class="story-card" href="https://other.example/n/2"><h2>Team wins final</h2></a>'
               '<a class="story-card" href="/n/3"><h3>Opener doubtful</h3></a>')
    article = ('<html><head><script>var x=1;</script></head><body><h1> Big news </h1><nav>menu</nav>'
               '<div class="story-content"><p> First line. </p><p></p><p>Mumbai Indians star misses out '
               'on 3 April 2024 with a knee strain.</p><script>s()</script></div></body></html>')
    pages = spark.createDataFrame([
        (1, "alpha", "https://alpha.example/list?p=1", "listing", listing, None, T0),
        (2, "alpha", "https://alpha.example/a", "article", article, None, T0),
        (3, "alpha", "https://alpha.example/a", "article", article.replace("Big", "Later"), None,
         T0 + dt.timedelta(hours=1)),
    ], NEWS)
    heads = news.injury_headlines(pages).orderBy("card").collect()
    assert [(r.card, r.title, r.url) for r in heads] == [
        (1, "Star ruled out with hamstring", "https://alpha.example/n/1"),
        (3, "Opener doubtful", "https://alpha.example/n/3")]
    arts = {r.id: r for r in news.article_text(pages).collect()}
    assert arts[2].title == "Big news"
    assert arts[2].text == "First line.\nMumbai Indians star misses out on 3 April 2024 with a knee strain.\ns()"
    ent = news.injury_entities(news.article_text(pages)).where("id = 2").first()
    assert ent.teams == ["Mumbai Indians", "MI"] and ent.injury_types == ["knee", "strain"]
    assert ent.dates == ["3 April 2024"] and ent.status == "injured" and ent.confidence == 1.0
    store = news.recent_articles(pages).collect()
    assert len(store) == 1 and store[0].title == "Big news" and store[0].recency == 1


def test_weather_shapes_and_dew(spark):
    schema = "id long, provider string, city string, obs_date date, payload string, fetched_at timestamp"
    d = dt.date(2024, 4, 1)
    rows = [
        (1, "secondary", "town", d, '{"currentConditions": {"temp": 25, "humidity": 85, "dew": 23, '
                                    '"windspeed": 5, "icon": "fog"}}', T0),
        (2, "primary", " Town", d, '{"error": "quota"}', T0),
        (3, "primary", "CITY", d, '{"main": {"temp": 31, "humidity": 75, "dew_point": 0}, "wind": {"speed": 3}, '
                                  '"weather": [{"description": "haze"}]}', T0),
        (4, "primary", "city", d, '{"current": {"temp": 20, "humidity": 70, "dew_point": 15, "wind_speed": 1, '
                                  '"weather": [{"description": "clear"}]}}', T0 + dt.timedelta(hours=1)),
        (5, "secondary", "city", d, '{"days": [{"temp": 29, "humidity": 90, "dew": 28, "windspeed": 2}]}', T0),
    ]
    obs = {(r.city, r.provider): r for r in weather.weather_observations(
        spark.createDataFrame(rows, schema)).collect()}
    assert set(obs) == {("town", "secondary"), ("city", "primary")}
    assert obs[("town", "secondary")].description == "fog"
    assert obs[("city", "primary")].temperature == 20.0
    s = spark.createDataFrame([(25.0, 85.0, 23.0), (31.0, 75.0, 0.0), (20.0, 70.0, 15.0), (None, 80.0, 1.0),
                               (30.0, 80.1, 27.0)], "t double, h double, d double")
    got = [r[0] for r in s.select(weather.dew_probability(s.t, s.h, s.d)).collect()]
    assert got == [1.0, 0.2, 0.4, None, 0.8]


def test_latest_snapshots_sql(spark, sf001, odd_dir):
    from crease.sources import snapshots
    from tests.oracle import assert_same
    for d in (sf001, odd_dir):
        assert_same(snapshots.latest_snapshots_job(spark, d), snapshots.LATEST_SNAPSHOTS_SQL, d)


def test_weather_and_conditions_sql(spark, sf001, odd_dir):
    from tests.oracle import assert_same
    for d in (sf001, odd_dir):
        assert_same(weather.weather_observations_job(spark, d), weather.WEATHER_OBSERVATIONS_SQL, d)
        assert_same(weather.match_conditions_job(spark, d), weather.MATCH_CONDITIONS_SQL, d)
