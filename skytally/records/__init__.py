"""Record formats for each pipeline stage: job, response, staged record, export row and fact row."""
