"""Batch analyses: DataFrame transformations shared by batch and streaming jobs.

``actions`` always refers to the typed log from :func:`shoptrail.plans.ingest.normalize_actions`, and ``clicks`` to
the typed ad clicks from :func:`shoptrail.plans.ingest.parse_ad_clicks`. :mod:`shoptrail.plans.queries` runs each
analysis on a directory of input tables.
"""
