"""PII detection and redaction using gradient boosting over candidate spans.

``candidates`` generates spans, ``features`` extracts their features, ``boosting`` trains a classifier on
annotated texts such as those from ``examples``, and ``detector`` combines these steps. Inference on the
corpus is a single column expression of built-in functions, with no Python UDFs and no shuffle.
"""
