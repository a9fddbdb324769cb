"""Analytics reports built on the Silver and Gold tables."""
