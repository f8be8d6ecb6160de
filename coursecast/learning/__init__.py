"""Multilayer perceptron training and inference on Spark.

MLlib's perceptron doesn't support regression, ReLU, dropout, batch normalization or sample weights. Here Spark
partitions, caches and aggregates the data, and NumPy does the matrix arithmetic inside each task.
"""
