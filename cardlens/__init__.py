"""cardlens: Spark jobs for a trading-card catalog observed over time.

Daily price pulls, nested catalog payloads, restriction lists, annotations and pairwise judgments
become DataFrame jobs: see ``cardlens.jobs`` for the registry and ``python -m cardlens list``.
"""

__version__ = "0.1.0"
