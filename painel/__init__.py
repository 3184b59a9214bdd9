"""painel: Spark jobs for public labour-market and federal tax-revenue data.

Two applications share this package:

* the labour job lands job-flow, job-stock and survey data (Bronze), cleans it
  (Silver) and computes gender wage gaps, workforce shares and hiring balances
  (Gold);
* the revenue job turns a wide monthly revenue table into a star schema and
  answers OLAP queries, KPIs and business questions over it.

Everything is a lazy DataFrame function; see :mod:`painel.plans`.
"""

__version__ = "0.1.0"
