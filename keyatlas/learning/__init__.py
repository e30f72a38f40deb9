"""Machine learning alternatives to hand-written rules, trained and applied on Spark."""
