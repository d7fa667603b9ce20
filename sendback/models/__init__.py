"""Training, validation and tuning of Spark MLlib tree ensembles."""
