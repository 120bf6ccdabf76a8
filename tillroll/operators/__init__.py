"""DataFrame -> DataFrame operators: cleaning, baskets, mining, RFM, reports, quality."""
