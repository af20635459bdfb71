"""farelens: Spark jobs for airfare offer data.

Ingest and validate landed offer CSV lines, compute monthly average fares per
route distance class, and profile the offer table at scale. Every operator is a
DataFrame-to-DataFrame function made of Spark's built-in expressions.
"""

__version__ = "0.1.0"
