"""judicata: Spark-native extraction and analytics over crawled court judgments.

The library turns raw crawled lines of Chinese court judgments and their
supplementary metadata into typed tables: case metadata, parties and causes
of action, court officers, lawyers and law firms, and court fees, plus the
analytics built on them.  Every job is a Spark DataFrame plan; see README.md.
"""

__version__ = "0.1.0"
