"""Fitted models. Unlike operators, most of these trigger Spark jobs when called."""
