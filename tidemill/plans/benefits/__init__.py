"""Score health plans by the prevalence, in the counties they serve, of the chronic conditions their benefits target."""
