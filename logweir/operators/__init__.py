"""DataFrame transformations.

The modules in this package are general-purpose operators that stay parallel under heavy key skew.
The sub-packages apply them to logs, metrics, load-test runs and the contact book.
"""
