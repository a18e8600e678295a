"""The analyses.

``core`` (the ten report analyses), ``documented`` (answers stated in the
report's prose), ``profiles`` (person and unit breakdowns), ``timeline``
(the report feed), ``quality`` (validation and audits), ``batch`` (stored
outputs and the batch report), ``estimates`` (approximate answers and
sampling), ``linkage`` (crash components and location clusters),
``models`` (Spark ML risk models) and ``blocks`` (each building block on
its own).
"""
