"""PII detection and redaction in pure Spark SQL.

High-recall regexes generate candidate spans, which may overlap (`candidates`). Gradient-boosted
trees score each span on format and context features, and calibrated thresholds filter the results
(`model`). `examples` generates labelled text to bootstrap a model, and `redaction` applies a model
to documents.
"""
