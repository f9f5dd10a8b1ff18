"""Jobs and reports. Each is a function that takes a SparkSession and a source and returns a DataFrame.

Each job has a reference query in an adjacent ``.sql`` file of the same name, which the tests compare its output with.
"""
