"""grainledger: Spark-native analytics over the operating data of a manufacturing business game.

Every operator is a lazy DataFrame transformation that covers all companies and products in one plan:
sales profitability, market share and portfolios, price and marketing advice, stock and procurement
alerts, and cash, debt and valuation rules. ``grainledger.plans`` holds ready-made jobs that read the
source tables from a folder and run one operator each.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
