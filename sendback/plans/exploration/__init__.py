"""Exploratory data analysis: profiling, labelled vs. unlabelled data, and customer cohorts."""
