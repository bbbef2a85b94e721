"""DataFrame -> DataFrame operators: rules, classification, checks, profiles."""
