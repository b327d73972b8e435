"""sideline: Spark-native analytics for head-to-head game results.

From raw deliveries of games, team and stadium dimensions, stored weather
responses and prediction requests, the package builds typed current games,
settles spread and over/under bets, rates teams with Elo, derives each team's
rolling form and season standings, picks winners, spreads and totals, trains
and compares home-win models with MLlib, and scores requests and upcoming
games. Every operator is a DataFrame -> DataFrame function so that jobs
compose and Catalyst plans them as a whole.
"""

__version__ = "0.1.0"
