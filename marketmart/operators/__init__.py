"""DataFrame operators: roster, cleaning, quality, dimensions, facts and marts."""
