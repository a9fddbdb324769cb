"""Document quality filtering with heuristic rules, an isolation forest and a trained classifier."""
