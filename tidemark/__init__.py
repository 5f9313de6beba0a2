"""Change-event pipeline for keyed tables on Spark: publish, receive, capture once, reconcile."""
