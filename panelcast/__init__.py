"""panelcast: Spark-native feature engineering and next-game forecasting on player-week panels.

The library turns weekly box scores into a labelled entity-by-time panel (one row per
player and game), adds trailing history features, trains ridge and neural regressors on
season-based splits, explains them and ranks projections for a target week. Every step
is a lazy DataFrame plan; only model statistics and weights reach the driver.
"""

__version__ = "0.1.0"
