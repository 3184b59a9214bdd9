"""Logical plans: pure DataFrame -> DataFrame functions of the two applications.

* :mod:`painel.plans.labour` - job flows and job stock, Silver and Gold.
* :mod:`painel.plans.survey` - survey payloads, Silver and Gold.
* :mod:`painel.plans.revenue` - revenue star schema and reports.

Nothing here reads or writes; :mod:`painel.jobs` wires plans to storage.
"""
