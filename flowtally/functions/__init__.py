"""Column expressions for periods, assets and money.

Column arguments are SQL strings: either a column name or an expression.
"""
