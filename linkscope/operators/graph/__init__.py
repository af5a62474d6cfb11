"""Operators on undirected graphs.

A graph is a DataFrame of edges with ``src`` and ``dst`` columns of type BIGINT. Where an operator
takes ``by``, those grouping columns identify independent graphs within one DataFrame; they must not
be null.
"""
