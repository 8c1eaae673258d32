"""Weather observations from three payload shapes, and match conditions with a dew score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.text import STRIP_PATTERN, strip
from crease.sources.tables import Tables

_VC = "struct<temp:double, humidity:double, dew:double, windspeed:double, conditions:string, icon:string>"
WEATHER_SCHEMA = (
    "current struct<temp:double, humidity:double, dew_point:double, wind_speed:double, "
    "weather:array<struct<description:string>>>, "
    "main struct<temp:double, humidity:double, dew_point:double>, wind struct<speed:double>, "
    "weather array<struct<description:string>>, "
    f"currentConditions {_VC}, days array<{_VC}>")



def normalize_city(c: F.Column) -> F.Column:
    return F.lower(strip(c))


def weather_observations(payloads: DataFrame) -> DataFrame:
    """One observation per (city, date): the preferred provider's latest usable payload."""
    doc = F.from_json("payload", WEATHER_SCHEMA)
    cur, main, vc = doc["current"], doc["main"], F.coalesce(doc["currentConditions"], F.get(doc["days"], 0))
    shape = F.when(cur.isNotNull(), 1).when(main.isNotNull(), 2).when(vc.isNotNull(), 3)

    def pick(a, b_, c):
        return F.when(shape == 1, a).when(shape == 2, b_).when(shape == 3, c)

    obs = payloads.select(
        "id", "provider", "fetched_at", normalize_city(F.col("city")).alias("city"), "obs_date",
        pick(cur["temp"], main["temp"], vc["temp"]).alias("temperature"),
        pick(cur["humidity"], main["humidity"], vc["humidity"]).alias("humidity"),
        pick(cur["dew_point"], main["dew_point"], vc["dew"]).alias("dew_point"),
        pick(cur["wind_speed"], doc["wind"]["speed"], vc["windspeed"]).alias("wind_speed"),
        pick(F.coalesce(F.get(cur["weather"], 0)["description"], F.lit("")),
             F.coalesce(F.get(doc["weather"], 0)["description"], F.lit("")),
             F.coalesce(vc["conditions"], vc["icon"], F.lit(""))).alias("description"))
    usable = obs.where(F.col("temperature").isNotNull())
    prio = F.when(F.col("provider") == "primary", 0).when(F.col("provider") == "secondary", 1).otherwise(2)
    # Preferred provider first, then the latest fetch, then the highest id: a max over (-prio, fetched_at, id).
    fetched = F.coalesce(F.col("fetched_at"), F.to_timestamp(F.lit("0001-01-01 00:00:00")))
    best = F.max_by(F.struct("provider", "temperature", "humidity", "dew_point", "wind_speed", "description"),
                    F.struct((-prio).alias("p"), fetched.alias("f"), "id"))
    return (usable.groupBy("city", "obs_date").agg(best.alias("r"))
            .select("city", "obs_date", "r.*"))


def dew_probability(temp: F.Column, humidity: F.Column, dew: F.Column) -> F.Column:
    """Dew score in tenths, summed then scaled: humidity, dew-point gap and temperature band."""
    h = F.when(humidity > 80, 4).when(humidity > 70, 2).otherwise(0)
    usable_gap = dew.isNotNull() & (dew != 0) & temp.isNotNull() & (temp != 0)
    gap = temp - dew
    g = F.when(usable_gap & (gap < 3), 4).when(usable_gap & (gap < 6), 2).otherwise(0)
    t = F.when((temp != 0) & temp.between(20, 30), 2).otherwise(0)
    score = F.least(h + g + t, F.lit(10)) / 10.0
    return F.when(temp.isNotNull() & humidity.isNotNull(), score)


def match_conditions(fixtures: DataFrame, venues: DataFrame, observations: DataFrame) -> DataFrame:
    """Weather and dew score per match from its venue's city and the match date."""
    m = (fixtures.select("match_id", "venue_id", F.to_date("match_date").alias("obs_date"))
         .join(venues.select("venue_id", normalize_city(F.col("city")).alias("city")), "venue_id", "left"))
    j = m.join(observations, ["city", "obs_date"], "left")
    return j.select("match_id", "temperature", "humidity", "dew_point", "wind_speed",
                    F.col("description").alias("weather_condition"),
                    dew_probability(F.col("temperature"), F.col("humidity"), F.col("dew_point"))
                    .alias("dew_probability"))


# ---------------------------------------------------------------- jobs

def weather_observations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_observations(Tables(spark, base_dir).weather_payloads)


def match_conditions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return match_conditions(t.fixtures, t.venues, weather_observations(t.weather_payloads))


# ---------------------------------------------------------------- reference SQL

WEATHER_OBSERVATIONS_SQL = f"""
WITH p AS (
    SELECT id, provider, lower(regexp_replace(city, '{STRIP_PATTERN}', '', 'g')) AS city, obs_date,
           coalesce(fetched_at, TIMESTAMP '0001-01-01 00:00:00') AS fetched,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
    FROM weather_payloads),
s AS (
    SELECT *,
           CASE WHEN json_type(j, '$.current') NOT IN ('NULL') THEN 1
                WHEN json_type(j, '$.main') NOT IN ('NULL') THEN 2
                WHEN json_type(j, '$.currentConditions') NOT IN ('NULL') THEN 3
                WHEN json_type(j, '$.days[0]') NOT IN ('NULL') THEN 4 END AS shape
    FROM p),
v AS (
    SELECT id, provider, city, obs_date, fetched,
           CAST(CASE shape WHEN 1 THEN json_extract(j, '$.current.temp') WHEN 2 THEN json_extract(j, '$.main.temp')
                WHEN 3 THEN json_extract(j, '$.currentConditions.temp') WHEN 4 THEN json_extract(j, '$.days[0].temp')
                END AS DOUBLE) AS temperature,
           CAST(CASE shape WHEN 1 THEN json_extract(j, '$.current.humidity')
                WHEN 2 THEN json_extract(j, '$.main.humidity')
                WHEN 3 THEN json_extract(j, '$.currentConditions.humidity')
                WHEN 4 THEN json_extract(j, '$.days[0].humidity') END AS DOUBLE) AS humidity,
           CAST(CASE shape WHEN 1 THEN json_extract(j, '$.current.dew_point')
                WHEN 2 THEN json_extract(j, '$.main.dew_point')
                WHEN 3 THEN json_extract(j, '$.currentConditions.dew') WHEN 4 THEN json_extract(j, '$.days[0].dew')
                END AS DOUBLE) AS dew_point,
           CAST(CASE shape WHEN 1 THEN json_extract(j, '$.current.wind_speed')
                WHEN 2 THEN json_extract(j, '$.wind.speed')
                WHEN 3 THEN json_extract(j, '$.currentConditions.windspeed')
                WHEN 4 THEN json_extract(j, '$.days[0].windspeed') END AS DOUBLE) AS wind_speed,
           CASE shape WHEN 1 THEN coalesce(json_extract_string(j, '$.current.weather[0].description'), '')
                WHEN 2 THEN coalesce(json_extract_string(j, '$.weather[0].description'), '')
                WHEN 3 THEN coalesce(json_extract_string(j, '$.currentConditions.conditions'),
                                     json_extract_string(j, '$.currentConditions.icon'), '')
                WHEN 4 THEN coalesce(json_extract_string(j, '$.days[0].conditions'),
                                     json_extract_string(j, '$.days[0].icon'), '') END AS description
    FROM s)
SELECT city, obs_date, w.provider, w.temperature, w.humidity, w.dew_point, w.wind_speed, w.description
FROM (SELECT city, obs_date,
             arg_max({{'provider': provider, 'temperature': temperature, 'humidity': humidity,
                       'dew_point': dew_point, 'wind_speed': wind_speed, 'description': description}},
                     (CASE provider WHEN 'primary' THEN 0 WHEN 'secondary' THEN -1 ELSE -2 END, fetched, id)) AS w
      FROM v WHERE temperature IS NOT NULL GROUP BY city, obs_date)
"""

MATCH_CONDITIONS_SQL = f"""
WITH o AS ({WEATHER_OBSERVATIONS_SQL}),
m AS (SELECT f.match_id, CAST(f.match_date AS DATE) AS obs_date,
             lower(regexp_replace(v.city, '{STRIP_PATTERN}', '', 'g')) AS city
      FROM fixtures f LEFT JOIN venues v ON v.venue_id = f.venue_id),
j AS (SELECT m.match_id, o.temperature, o.humidity, o.dew_point, o.wind_speed, o.description
      FROM m LEFT JOIN o ON o.city = m.city AND o.obs_date = m.obs_date)
SELECT match_id, temperature, humidity, dew_point, wind_speed, description AS weather_condition,
       CASE WHEN temperature IS NOT NULL AND humidity IS NOT NULL THEN
           least((CASE WHEN humidity > 80 THEN 4 WHEN humidity > 70 THEN 2 ELSE 0 END)
                 + (CASE WHEN dew_point IS NOT NULL AND dew_point <> 0 AND temperature <> 0
                              AND temperature - dew_point < 3 THEN 4
                         WHEN dew_point IS NOT NULL AND dew_point <> 0 AND temperature <> 0
                              AND temperature - dew_point < 6 THEN 2 ELSE 0 END)
                 + (CASE WHEN temperature <> 0 AND temperature BETWEEN 20 AND 30 THEN 2 ELSE 0 END), 10) / 10.0
       END AS dew_probability
FROM j
"""
