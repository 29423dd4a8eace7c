"""Record linkage between establishments and associations, and reports on the results."""
