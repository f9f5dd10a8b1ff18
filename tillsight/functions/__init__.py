"""Column expressions for parsing, date arithmetic, customer metrics and labelling rules.

All of them compile to built-in Spark expressions; none uses a Python UDF.
"""
