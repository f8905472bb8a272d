-- The export sheet's year columns as rows.
SELECT source_file, sheet_row, importers, product_description,
       unnest(range(2013, 2023)) AS year, unnest([exported_value_in_2013, exported_value_in_2014, exported_value_in_2015, exported_value_in_2016, exported_value_in_2017, exported_value_in_2018, exported_value_in_2019, exported_value_in_2020, exported_value_in_2021, exported_value_in_2022]) AS value
FROM export_sheet_rows
