"""ML alternatives to the rule-based logic: churn, deal wins, person matching and clustering."""
