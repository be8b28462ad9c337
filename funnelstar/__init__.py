"""funnelstar: sales-funnel analytics on Spark.

Raw lead exports land as all-string bronze, are typed, conformed, quarantined and
deduplicated into silver, and become a gold star schema (dimensions, a lead fact and a
stage-event fact) united with live operational rows. Governed measures, dashboard views,
board operations, marts and streaming refreshes are built on top, each as a lazy
DataFrame function.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming", "reports"]
