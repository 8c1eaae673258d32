"""crease: Spark-native analytics for ball-by-ball Twenty20 league data.

Landed match archives, schedule feeds, scorecards, news pages and weather
payloads become typed tables; batting, bowling, team, venue and match
statistics, searches and data-quality audits are DataFrame functions that
cover every player, team or match at once.
"""

__version__ = "0.1.0"
