"""Operators for preparing language-model training data on Spark.

Near-duplicate removal, secret scanning, toxicity scoring, source mixing,
repeated-passage removal, language-model scoring, host quality rules, chat
formatting and byte-pair encoding. Nothing else in the package imports this
subpackage.
"""
