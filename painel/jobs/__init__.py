"""Runnable jobs: each takes a session and the folder of source tables.

Every function here reads the source tables under ``base_dir`` (see
:mod:`painel.sources.tables`), runs one plan from :mod:`painel.plans` and
returns its result as a DataFrame; jobs that land or publish data write under
the shared work folder named by ``spark.checkpoint.dir``.
"""
