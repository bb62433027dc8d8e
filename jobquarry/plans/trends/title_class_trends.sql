SELECT * FROM ${region_trends region_series=title_class_series}
