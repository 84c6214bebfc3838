"""The sales model, its reports and jobs, built from the generic operators."""
