"""Lending market analyses, implemented as DataFrame transformations.

They build on four views of the balances defined in ``valuation``: positions, holdings,
accounts and portfolios. Addresses are always compared exactly, without normalization.
"""
