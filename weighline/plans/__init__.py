"""Reports, repeated runs and jobs, as lazy DataFrame plans."""
