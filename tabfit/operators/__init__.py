"""Table operators: cleaning, profiling, sampling, models, selection and reports."""
