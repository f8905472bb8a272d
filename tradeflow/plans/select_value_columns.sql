-- The export sheet's key and exported-value columns.
SELECT importers, product_description, exported_value_in_2013, exported_value_in_2014, exported_value_in_2015, exported_value_in_2016, exported_value_in_2017, exported_value_in_2018, exported_value_in_2019, exported_value_in_2020, exported_value_in_2021, exported_value_in_2022
FROM export_sheet_rows
