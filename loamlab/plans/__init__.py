"""Laboratory calculations expressed as DataFrame transformations.

Plans expect inputs as provided by `loamlab.sources.lab.Lab`: columns have their declared types, and
missing values are always null. A null operand or division by zero yields null.
"""
