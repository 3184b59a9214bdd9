"""Tax-revenue warehouse: star schema (:mod:`.star`) and reports (:mod:`.reports`)."""
