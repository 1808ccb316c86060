"""shelfstar: a PySpark star-schema warehouse for supermarket shelf-price surveys.

Subpackages: ``sources`` (files, tables, JDBC), ``functions`` (column
expressions), ``operators`` (numbering, dimension loading, lookups, report
building blocks), ``plans`` (the survey warehouse and its reports),
``streaming`` (stream loads) and ``jobs`` (one function per job).
"""

__version__ = "0.1.0"
